"""Control limits: mean plus three population SD of monthly mortality rates.

Months are weighted equally whatever their patient counts. A series holding a
NULL rate has no mean and no limit, and its SD reads 0. The tested month is
part of its own limit, so a series of ten or fewer months can never breach.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.functions.columns import above, first_of_month, month_index, month_name
from wardstat.operators.mortality import DEFAULT_AS_OF

H = "hospital_name"
SD_MULTIPLIER = 3.0


def _limit_columns(n: Column, n_rates: Column, mean: Column, sd: Column, k: float) -> list[Column]:
    has_null = n_rates < n
    avg = F.when(~has_null, mean)
    std = F.when(has_null, F.lit(0.0)).otherwise(sd)
    return [avg.alias("avg_mortality_rate"), std.alias("std_deviation"), (avg + F.lit(k) * std).alias("threshold_3sd")]


def _limit_aggs(rate: str = "mortality_rate", k: float = SD_MULTIPLIER) -> list[Column]:
    return _limit_columns(F.count(F.lit(1)), F.count(rate), F.avg(rate), F.stddev_pop(rate), k)


def month_range(monthly: DataFrame, start=None, end=None) -> DataFrame:
    """Stored rows whose month lies in [month of start, month of end]; the day is ignored."""
    idx = month_index("year", "month")
    first = cal.as_date(start)
    last = cal.as_date(end)
    if first is not None:
        monthly = monthly.filter((F.col("year") >= first.year) & (idx >= cal.idx_of(first)))  # the year alone prunes the scan
    if last is not None:
        monthly = monthly.filter((F.col("year") <= last.year) & (idx <= cal.idx_of(last)))
    return monthly


def for_hospital(df: DataFrame, hospital: str | None) -> DataFrame:
    """Rows of one hospital (exact name); None or an empty name keeps all."""
    return df.filter(F.col(H) == F.lit(hospital)) if hospital else df


def hospital_statistics(monthly: DataFrame, k: float = SD_MULTIPLIER) -> DataFrame:
    """Mean, population SD and mean + k SD of every hospital's stored monthly rates."""
    return monthly.groupBy(H).agg(*_limit_aggs(k=k))


def range_statistics(monthly: DataFrame, hospital: str | None = None, start="2024-11-01", end="2025-11-19") -> DataFrame:
    """One row: the limit of the stored rates in a month range, one hospital or all pooled."""
    rows = for_hospital(month_range(monthly, start, end), hospital)
    return rows.agg(F.count(F.lit(1)).alias("n_months"), *_limit_aggs())


def series_breaches(monthly: DataFrame, start=None, end=None, k: float = SD_MULTIPLIER) -> DataFrame:
    """Stored months above the limit of their own hospital's series over the range."""
    rows = month_range(monthly, start, end)
    w = Window.partitionBy(H)
    limit = _limit_columns(
        F.count(F.lit(1)).over(w),
        F.count("mortality_rate").over(w),
        F.avg("mortality_rate").over(w),
        F.stddev_pop("mortality_rate").over(w),
        k,
    )[2]
    rows = rows.withColumn("threshold", limit)
    return rows.filter(above("mortality_rate", "threshold")).select(H, "year", "month", "mortality_rate", "threshold")


def daily_breaches(daily: DataFrame, limits: DataFrame, check_date=None) -> DataFrame:
    """Hospitals whose stored daily rate on one day is above their stored monthly-based limit.

    The limits table has one row per hospital; hospitals without a row, or
    with a NULL limit or rate, never breach.
    """
    day = cal.as_date(check_date, DEFAULT_AS_OF)
    rows = daily.filter(F.col("date") == cal.date_lit(day)).select(H, "date", "mortality_rate")
    joined = rows.join(limits.select(H, F.col("threshold_3sd").alias("threshold")), H)
    return joined.filter(above("mortality_rate", "threshold")).select(H, "date", "mortality_rate", "threshold")


def monthly_series(monthly: DataFrame, hospital: str | None = None, start=None, end=None, as_of=None) -> DataFrame:
    """Stored rows in a month range with first-of-month date, month name and 'Month YYYY' label.

    The default range is the twelve months before ``as_of`` through its month.
    """
    as_of = cal.as_date(as_of, DEFAULT_AS_OF)
    start = cal.as_date(start, _months_before(as_of, 12))
    end = cal.as_date(end, as_of)
    rows = for_hospital(month_range(monthly, start, end), hospital)
    period = first_of_month("year", "month")
    return rows.select(
        H,
        "year",
        "month",
        "total_patients",
        "deaths",
        "mortality_rate",
        period.alias("period"),
        month_name(period).alias("month_name"),
        F.concat_ws(" ", month_name(period), F.col("year").cast("string")).alias("label"),
    )


def hospital_series(monthly: DataFrame, hospital: str | None = None, start=None, end=None, as_of=None) -> DataFrame:
    """A monthly series with the limit of the whole returned range and the months above it.

    The statistics cover every returned row (all hospitals pooled when no
    name is given). They are one aggregate row, computed first and attached
    to the rows as literals.
    """
    rows = monthly_series(monthly, hospital, start, end, as_of)
    stats = rows.agg(*_limit_aggs()).first()
    out = rows.select(
        H,
        "year",
        "month",
        "period",
        "month_name",
        "label",
        "total_patients",
        "deaths",
        "mortality_rate",
        F.lit(stats["avg_mortality_rate"]).cast("double").alias("avg_mortality_rate"),
        F.lit(stats["std_deviation"]).cast("double").alias("std_deviation"),
        F.lit(stats["threshold_3sd"]).cast("double").alias("threshold_3sd"),
    )
    return out.withColumn("breach", above("mortality_rate", "threshold_3sd"))


def _months_before(day: dt.date, n: int) -> dt.date:
    idx = cal.idx_of(day) - n
    y, m = idx // 12, idx % 12 + 1
    from calendar import monthrange

    return dt.date(y, m, min(day.day, monthrange(y, m)[1]))


_LIMITS = """
  CASE WHEN count(mortality_rate) = count(*) THEN avg(mortality_rate) END AS avg_mortality_rate,
  CASE WHEN count(mortality_rate) < count(*) THEN 0.0 ELSE stddev_pop(mortality_rate) END AS std_deviation,
  CASE WHEN count(mortality_rate) = count(*) THEN avg(mortality_rate) + 3 * stddev_pop(mortality_rate) END AS threshold_3sd
"""

# Reference SQL (DuckDB) with the default arguments.
HOSPITAL_STATISTICS_SQL = f"SELECT hospital_name, {_LIMITS} FROM monthly_cache GROUP BY hospital_name"

RANGE_STATISTICS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_months, {_LIMITS}
FROM monthly_cache WHERE year * 12 + month BETWEEN 2024 * 12 + 11 AND 2025 * 12 + 11
"""

SERIES_BREACHES_SQL = f"""
WITH l AS (SELECT hospital_name, {_LIMITS} FROM monthly_cache GROUP BY hospital_name)
SELECT m.hospital_name, m.year, m.month, m.mortality_rate, l.threshold_3sd AS threshold
FROM monthly_cache m JOIN l USING (hospital_name)
WHERE m.mortality_rate - l.threshold_3sd > 1e-9
"""

DAILY_BREACHES_SQL = """
SELECT d.hospital_name, d.date, d.mortality_rate, l.threshold_3sd AS threshold
FROM daily_cache d JOIN limits_cache l USING (hospital_name)
WHERE d.date = DATE '2025-11-19' AND d.mortality_rate - l.threshold_3sd > 1e-9
"""

HOSPITAL_SERIES_SQL = f"""
WITH r AS (SELECT * FROM monthly_cache WHERE year * 12 + month BETWEEN 2024 * 12 + 11 AND 2025 * 12 + 11),
     s AS (SELECT {_LIMITS} FROM r)
SELECT r.hospital_name, r.year, r.month, make_date(r.year, r.month, 1) AS period,
       strftime(make_date(r.year, r.month, 1), '%B') AS month_name,
       strftime(make_date(r.year, r.month, 1), '%B') || ' ' || CAST(r.year AS VARCHAR) AS label,
       r.total_patients, r.deaths, r.mortality_rate,
       (SELECT avg_mortality_rate FROM s) AS avg_mortality_rate,
       (SELECT std_deviation FROM s) AS std_deviation,
       (SELECT threshold_3sd FROM s) AS threshold_3sd,
       coalesce(r.mortality_rate - (SELECT threshold_3sd FROM s) > 1e-9, false) AS breach
FROM r
"""

MONTHLY_SERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hospital_name, year, month) AS BIGINT) AS seq,
       hospital_name, year, month, total_patients, deaths, mortality_rate, make_date(year, month, 1) AS period,
       strftime(make_date(year, month, 1), '%B') AS month_name,
       strftime(make_date(year, month, 1), '%B') || ' ' || CAST(year AS VARCHAR) AS label
FROM monthly_cache WHERE year * 12 + month BETWEEN 2024 * 12 + 11 AND 2025 * 12 + 11
"""
