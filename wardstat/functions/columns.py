"""Column rules shared by every job.

Each function returns a Spark ``Column`` built from built-in functions only, so
the rules stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A discharge disposition marks a death when it contains this word, in any case.
DEATH_WORD = "death"

# Gap below which a value and its threshold count as equal; strict tests
# ("value above threshold") ask for more than this, so floating-point noise in a
# mean plus SD never fires an alert on its own.
TOLERANCE = 1e-9


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_death(disposition: Column | str) -> Column:
    """True when the disposition text, lower-cased, contains "death"; NULL is no death."""
    return F.coalesce(F.lower(_c(disposition)).contains(DEATH_WORD), F.lit(False))


def rate_percent(deaths: Column | str, stays: Column | str) -> Column:
    """Unrounded deaths per 100 stays; 0 when there are no stays."""
    ratio = F.try_divide(_c(deaths).cast("double"), _c(stays).cast("double"))
    return F.coalesce(ratio * F.lit(100.0), F.lit(0.0))


def rate_2dp(deaths: Column | str, stays: Column | str) -> Column:
    """Deaths per 100 stays, rounded to two decimals with ties to even.

    The percent is scaled by 100 and rounded to the nearest integer with ties
    to even, on the double value, then scaled back; so 1/32 gives 3.12 and
    5/32 gives 15.62. NULL when there are no stays.
    """
    pct = F.try_divide(_c(deaths).cast("double"), _c(stays).cast("double")) * F.lit(100.0)
    return F.rint(pct * F.lit(100.0)) / F.lit(100.0)


def above(value: Column | str, threshold: Column | str) -> Column:
    """Strictly above the threshold by more than the tolerance; NULL on either side is false."""
    return F.coalesce((_c(value) - _c(threshold)) > F.lit(TOLERANCE), F.lit(False))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly one."""
    return _c(year).cast("int") * F.lit(12) + _c(month).cast("int") - F.lit(1)


def index_year(idx: Column | str) -> Column:
    return F.floor(_c(idx) / F.lit(12)).cast("int")


def index_month(idx: Column | str) -> Column:
    return (F.pmod(_c(idx), F.lit(12)) + F.lit(1)).cast("int")


def period_label(idx: Column | str) -> Column:
    """'YYYY-MM' text of a month index."""
    return F.format_string("%04d-%02d", index_year(idx), index_month(idx))


def first_of_month(year: Column | str, month: Column | str) -> Column:
    return F.make_date(_c(year), _c(month), F.lit(1))


def month_name(period: Column | str) -> Column:
    """Full English month name, such as 'November'."""
    return F.date_format(_c(period), "MMMM")


def fixed2(x: Column | str) -> Column:
    """Two-decimal text, ties to even on the exact binary value (0.125 gives 0.12)."""
    return F.call_function("format_number", _c(x).cast("double"), F.lit("0.00"))


def fixed2_ties_up(x: Column | str) -> Column:
    """Two-decimal text with exact binary ties rounded away from zero (0.125 gives 0.13).

    A double lies exactly halfway between two cents only when it is an odd
    multiple of 1/8; those values are nudged away from zero before formatting.
    Every other value rounds the same way under either rule.
    """
    v = _c(x).cast("double")
    eighths = v * F.lit(8.0)
    is_tie = (eighths == F.floor(eighths)) & (F.pmod(eighths, F.lit(2.0)) == F.lit(1.0))
    nudged = F.when(is_tie, v + F.signum(v) * F.lit(0.001)).otherwise(v)
    return F.call_function("format_number", nudged, F.lit("0.00"))
