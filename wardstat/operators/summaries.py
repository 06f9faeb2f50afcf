"""Overviews of the stored tables and of the alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.columns import month_index, period_label
from wardstat.functions.ordering import with_position
from wardstat.operators.alerts import MODELS
from wardstat.operators.limits import for_hospital, month_range

H = "hospital_name"


def coverage_summary(monthly: DataFrame) -> DataFrame:
    """One row: stored rows, hospitals, stays, deaths and the sorted distinct months present."""
    return monthly.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(H).alias("n_hospitals"),
        F.sum("total_patients").cast("long").alias("total_patients"),
        F.sum("deaths").cast("long").alias("deaths"),
        F.sort_array(F.collect_set(period_label(month_index("year", "month")))).alias("months"),
    )


def alert_summary(alerts: DataFrame, model_ids=None) -> DataFrame:
    """Per model: alert count, total deaths and unweighted mean rate; models without alerts included."""
    ids = [m.model_id for m in MODELS] if model_ids is None else list(model_ids)
    per_model = alerts.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.sum("deaths").alias("total_deaths"),
        F.avg("mortality_rate").alias("mean_rate"),
    )
    models = alerts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(i) for i in ids])).alias("model_id"))
    out = models.join(per_model, "model_id", "left")
    return out.select(
        "model_id",
        F.coalesce(F.col("alert_count"), F.lit(0)).cast("long").alias("alert_count"),
        F.coalesce(F.col("total_deaths"), F.lit(0)).cast("long").alias("total_deaths"),
        F.col("mean_rate").cast("double"),
    )


def hospital_list(monthly: DataFrame) -> DataFrame:
    """Distinct stored hospital names with their 1-based rank by code point."""
    names = with_position(monthly.select(H).distinct(), [H], "rank")
    return names.select(F.col("rank").cast("int"), H)


def monthly_read(monthly: DataFrame, hospital: str | None = None, start=None, end=None) -> DataFrame:
    """Stored monthly rows for an optional hospital and inclusive month range, numbered in order."""
    rows = for_hospital(month_range(monthly, start, end), hospital)
    rows = rows.select(H, "year", "month", "total_patients", "deaths", "mortality_rate")
    return with_position(rows, [H, "year", "month"])


def daily_read(daily: DataFrame, start="2025-11-19", end="2025-11-19") -> DataFrame:
    """Stored daily rows dated in [start, end]."""
    rows = daily.filter(F.col("date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    return rows.select(H, "date", "total_patients", "deaths", "mortality_rate")


def statistics_read(limits: DataFrame, hospital: str | None = None) -> DataFrame:
    """Stored control limits of one hospital (exact name) or of all."""
    return for_hospital(limits, hospital).select(H, "avg_mortality_rate", "std_deviation", "threshold_3sd")


def bed_days_read(bed_days: DataFrame, hospital: str | None = None, start=None, end=None) -> DataFrame:
    """Stored bed days for an optional hospital and closed date range, numbered by hospital and date."""
    rows = for_hospital(bed_days, hospital)
    if start is not None:
        rows = rows.filter(F.col("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        rows = rows.filter(F.col("date") <= F.lit(str(end)).cast("date"))
    rows = with_position(rows.select(H, "date", "total_pbd"), [H, "date"])
    return rows.select("seq", H, "date", "total_pbd")


# Reference SQL (DuckDB) with the default arguments.
COVERAGE_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT hospital_name) AS BIGINT) AS n_hospitals,
       CAST(sum(total_patients) AS BIGINT) AS total_patients, CAST(sum(deaths) AS BIGINT) AS deaths,
       list_sort(list(DISTINCT printf('%04d-%02d', year, month))) AS months
FROM monthly_cache
"""
HOSPITAL_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hospital_name) AS INTEGER) AS rank, hospital_name
FROM (SELECT DISTINCT hospital_name FROM monthly_cache)
"""
MONTHLY_READ_SQL = """
SELECT hospital_name, year, month, total_patients, deaths, mortality_rate,
       CAST(row_number() OVER (ORDER BY hospital_name, year, month) AS BIGINT) AS seq
FROM monthly_cache
"""
DAILY_READ_SQL = """
SELECT hospital_name, date, total_patients, deaths, mortality_rate FROM daily_cache WHERE date = DATE '2025-11-19'
"""
STATISTICS_READ_SQL = "SELECT hospital_name, avg_mortality_rate, std_deviation, threshold_3sd FROM limits_cache"
BED_DAYS_READ_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hospital_name, date) AS BIGINT) AS seq, hospital_name, date, total_pbd
FROM bed_days_cache
"""
