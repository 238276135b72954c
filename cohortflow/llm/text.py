"""Column expressions over whole texts: words, shingles and their hashes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of anything but the six ASCII white-space characters.
GAP = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def windows(tokens: Column, width: int, short: bool = False) -> Column:
    """A 64-bit hash of every run of ``width`` words.

    A shorter text has none, or with ``short`` one for all of its words, if it has any.

    Runs are built by joining the hashes of two shorter ones, so a run of eight costs three steps.
    """
    def extend(runs: Column, length: int, single: Column) -> Column:
        if length == width:
            return F.slice(runs, 1, F.greatest(F.size(single) - (width - 1), F.lit(0)))
        if 2 * length <= width:
            longer = F.transform(runs, lambda h, i: F.xxhash64(h, F.get(runs, i + length)))
            return bind(longer, lambda x: extend(x, 2 * length, single))
        longer = F.transform(runs, lambda h, i: F.xxhash64(h, F.get(single, i + length)))
        return bind(longer, lambda x: extend(x, length + 1, single))

    runs = bind(F.transform(tokens, lambda w: F.xxhash64(w)), lambda single: extend(single, 1, single))
    if not short:
        return runs
    return F.when((F.size(tokens) > 0) & (F.size(tokens) < width), F.array(F.xxhash64(tokens))).otherwise(runs)
