"""Column expressions for the attribution and revenue data.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Reporting starts on this date in the cohort views.
REPORT_START = "2019-08-01"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def device_key(advertising_id: str = "advertising_id",
               developer_device_id: str = "developer_device_id") -> Column:
    """A device: its advertising id, or else its developer device id."""
    return F.coalesce(F.col(advertising_id), F.col(developer_device_id))


def is_open(event: str = "event") -> Column:
    """A session is an ``open`` event (exact text)."""
    return F.col(event) == F.lit("open")


def counted_purchase(event_type: str = "event_type",
                     purchase_state: str = "purchase_state") -> Column:
    """A purchase counts only in purchase state 0 or 3."""
    return (F.col(event_type) == F.lit("purchase")) & F.col(purchase_state).isin(0, 3)


def day_of(ts: str | Column) -> Column:
    """Calendar day of a timestamp in the session time zone (UTC)."""
    return F.to_date(col(ts))


def parse_day(text: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a date written as text; NULL when it does not parse."""
    return F.try_to_date(col(text), fmt)


def as_date(value) -> Column:
    """A date literal from ``datetime.date`` or ``yyyy-MM-dd`` text."""
    return F.lit(str(value)).cast("date")


def clean_app_name(name: str | Column) -> Column:
    """Make an app name safe for a shard name: drop ``'`` and turn ``_`` into ``--``."""
    return F.replace(F.replace(col(name), F.lit("'"), F.lit("")), F.lit("_"), F.lit("--"))


def shard_name(report_date: str | Column, clean_name: str | Column, part: str | Column) -> Column:
    """``<yyyy-MM-dd>_<clean app name>_part<n>``."""
    return F.concat(col(report_date).cast("string"), F.lit("_"), col(clean_name),
                    F.lit("_part"), col(part).cast("string"))


def money_units(cents: str | Column) -> Column:
    """Cents to currency units as a double."""
    return col(cents) / F.lit(100.0)


_WORD_START = re.compile(r"(?<=.)(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """camelCase to snake_case: a capital that starts a lower-case word begins a new part.

    ``appKey`` -> ``app_key``, ``adSourceChecks`` -> ``ad_source_checks``,
    ``eCPM`` -> ``ecpm`` (an all-capital run stays one part).
    """
    return _WORD_START.sub("_", name).lower()


_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def normalize_name(name: str) -> str:
    """Lower-case, then turn each run of characters outside a-z and 0-9 into one ``_``."""
    return _NON_ALNUM.sub("_", name.lower())
