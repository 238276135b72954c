"""Mixing sources to target weights with proportionate-fair block scheduling.

Every source is cut into blocks of equal size. While all sources last, a source of weight ``w``
should have had ``w * t`` blocks after ``t`` slots; once a source runs out, the others share its
slots in proportion. Block ``k`` may start when its source is due more than ``k`` blocks and must be
placed before it is due more than ``k + 1``. Giving each slot to the released block with the
earliest deadline keeps every source within one block of its due share at any point of the mix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.text import bind
from cohortflow.sources.tables import read_table

#: Documents that one ordering window sorts, at most, on average.
CELL = 1000
#: Guards floor and ceil against rounding noise in the due shares.
NOISE = 1e-9


def _target(weights: Mapping[str, float] | None, flatten: float) -> Column:
    """A source's unnormalised weight: given, or its size to the power ``flatten``."""
    if weights is None:
        return F.pow(F.col("documents"), F.lit(flatten))
    bad = {k: v for k, v in weights.items() if not v > 0}
    if bad:
        raise ValueError(f"weights must be positive: {bad}")
    least = min(weights.values())
    given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(given[F.col("mix_source")], F.lit(float(least)))


def schedule(sizes: DataFrame, weights: Mapping[str, float] | None = None, *, blocks: int = 1000,
             flatten: float = 0.5) -> DataFrame:
    """The slot of every block: ``mix_source, block, release, deadline, slot, block_size``.

    ``sizes`` has a row ``mix_source, documents`` for each source. The whole mix is cut into about
    ``blocks`` blocks, so the schedule is as long for any amount of data.
    """
    total = F.sum("documents").over(Window.partitionBy())
    sources = (sizes.withColumn("block_size", F.ceil(total / blocks))
               .withColumn("w", _target(weights, flatten))
               .withColumn("w", F.col("w") / F.sum("w").over(Window.partitionBy()))
               .withColumn("n", F.ceil(F.col("documents") / F.col("block_size"))))
    everyone = sources.agg(F.collect_list(F.struct("mix_source", "w", "n", "block_size")).alias("s"))

    def slots_when(progress: Column) -> Column:
        """Slots used once every lasting source has had ``progress`` times its weight."""
        return F.aggregate(F.col("s"), F.lit(0.0), lambda a, x: a + F.least(x["n"].cast("double"), x["w"] * progress))

    blocks_of_all = F.flatten(F.transform("s", lambda x: F.transform(
        F.sequence(F.lit(0).cast("bigint"), x["n"] - 1), lambda k: F.struct(
            F.ceil(slots_when((k + 1) / x["w"]) - NOISE).alias("deadline"),
            F.floor(slots_when(k / x["w"]) + NOISE).alias("release"),
            x["mix_source"].alias("mix_source"), k.alias("block"), x["block_size"].alias("block_size")))))

    def place(state: Column, slot: Column) -> Column:
        released = F.filter(state["waiting"], lambda b: b["release"] <= slot)
        return bind(F.coalesce(F.array_min(released), F.array_min(state["waiting"])), lambda pick: F.struct(
            F.filter(state["waiting"], lambda b: b != pick).alias("waiting"),
            F.concat(state["placed"], F.array(pick)).alias("placed")))

    block = "struct<deadline:bigint,release:bigint,mix_source:string,block:bigint,block_size:bigint>"
    return (everyone.select(blocks_of_all.cast(f"array<{block}>").alias("b"))
            .select(F.aggregate(
                F.sequence(F.lit(1), F.size("b")),
                F.struct(F.col("b").alias("waiting"), F.array().cast(f"array<{block}>").alias("placed")),
                lambda state, i: place(state, i - 1), lambda state: state["placed"]).alias("placed"))
            .where(F.size("placed") > 0)
            .select(F.posexplode("placed").alias("slot", "b"))
            .select("b.mix_source", "b.block", "b.release", "b.deadline", "slot", "b.block_size"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, *, source: str = "source",
                blocks: int = 1000, flatten: float = 0.5) -> DataFrame:
    """``docs`` with ``mix_block``, ``mix_slot`` and ``mix_position`` (from 0, without gaps).

    Read in order of ``mix_position``, the sources alternate by their weights. ``weights`` maps
    sources to positive numbers; sources it leaves out get the least of them. Without it, a source
    weighs its number of documents to the power ``flatten``, which favours small sources. Every row
    is placed once. Documents of a source come in a fixed random order. A NULL source is a source
    of its own, named by the empty string; repeated rows are placed one by one. ``docs`` must not
    have columns that begin with ``mix_``.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit("mix"))
    rows = docs.select("*", F.coalesce(F.col(source), F.lit("")).alias("mix_source"), order.alias("mix_order"))
    sizes = rows.groupBy("mix_source").agg(F.count("*").alias("documents"))

    size, n_cells = sizes.agg(F.ceil(F.sum("documents") / blocks), F.ceil(F.sum("documents") / CELL)).first()
    size, n_cells = size or 1, n_cells or 1

    # Number the rows of a source without sorting it in one task: cut the hash range into cells. All
    # sources have the same cells, so rows are dealt by source and cell at once, never by source alone.
    share = F.col("mix_order") / 2.0 ** 64 + 0.5
    rows = rows.withColumn("mix_cell", F.least(F.floor(share * n_cells), F.lit(n_cells - 1)))
    cells = rows.groupBy("mix_source", "mix_cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("mix_source").orderBy("mix_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("mix_source", "mix_cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("mix_before"))
    within = Window.partitionBy("mix_source", "mix_cell").orderBy("mix_order", "doc_id")
    ranked = (rows.withColumn("mix_rank", F.row_number().over(within) - 1)
              .join(cells, ["mix_source", "mix_cell"])
              .withColumn("mix_rank", F.col("mix_rank") + F.col("mix_before")))

    plan = schedule(sizes, weights, blocks=blocks, flatten=flatten)
    held = plan.join(sizes, "mix_source").withColumn(
        "held", F.least("block_size", F.col("documents") - F.col("block") * F.col("block_size")))
    start = F.coalesce(F.sum("held").over(Window.partitionBy().orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    placed = held.select("mix_source", F.col("block").alias("mix_block"), F.col("slot").alias("mix_slot"),
                         start.alias("mix_start"))
    return (ranked.withColumn("mix_block", F.floor(F.col("mix_rank") / size))
            .join(F.broadcast(placed), ["mix_source", "mix_block"])
            .select(*docs.columns, "mix_block", "mix_slot",
                    (F.col("mix_start") + F.col("mix_rank") % size).alias("mix_position")))


def run_source_mixing(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in a mix that favours small sources."""
    return mix_sources(read_table(spark, tables, "documents").select("doc_id", "source"))
