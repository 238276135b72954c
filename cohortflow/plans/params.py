"""Default report parameters of the bundled runners.

Every report function takes its dates as arguments; the runners
(``run_*(spark, tables_dir)``) use these defaults. ``REPORT_AS_OF`` is the
reporting clock: the last complete day of the data set being reported on.
"""

#: First day the cohort reports look at.
REPORT_START = "2019-08-01"
#: The reporting clock ("today") used by the runners.
REPORT_AS_OF = "2024-05-31"
#: Days before the clock that a restatement load re-extracts (both ends inclusive).
RESTATE_LOOKBACK_DAYS = 3
#: Day-N horizons of the cumulative cohort revenue.
REVENUE_HORIZONS = (1, 2, 3, 4, 5, 6, 7, 14, 30)
#: Ages (days since install) covered by the retention and revenue triangles.
TRIANGLE_MAX_AGE = 30
