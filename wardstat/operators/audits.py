"""Checks of the stored tables against each other: monthly rows beside daily sums, and names that differ only in writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

H = "hospital_name"


def monthly_rollup_check(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """Each stored month beside the sum of its stored days: equal, differs, no_daily or no_monthly."""
    key = [H, "year", "month"]
    days = daily.groupBy(H, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("total_patients").alias("daily_patients"), F.sum("deaths").alias("daily_deaths")
    )
    months = monthly.select(*key, F.col("total_patients").alias("monthly_patients"), F.col("deaths").alias("monthly_deaths"))
    same = (F.col("monthly_patients") == F.col("daily_patients")) & (F.col("monthly_deaths") == F.col("daily_deaths"))
    status = (
        F.when(F.col("n_days").isNull(), "no_daily")
        .when(F.col("monthly_patients").isNull(), "no_monthly")
        .when(same, "equal")
        .otherwise("differs")
    )
    return months.join(days, key, "full").select(
        *key, "monthly_patients", "monthly_deaths", F.coalesce("n_days", F.lit(0)).alias("n_days"), "daily_patients", "daily_deaths", status.alias("status")
    )


def hospital_name_audit(stays: DataFrame, monthly: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Every name in use, with the standard name among those that differ only in case or outer spaces.

    The standard name has the most stay rows, then the most monthly rows, then comes first by code point.
    """
    counts = None
    for name, table in (("stay_rows", stays), ("monthly_rows", monthly), ("list_rows", exclusions)):
        each = table.filter(F.col(H).isNotNull()).groupBy(H).agg(F.count(F.lit(1)).alias(name))
        counts = each if counts is None else counts.join(each, H, "full")
    names = counts.na.fill(0).withColumn("_group", F.lower(F.trim(H)))
    best = F.min_by(H, F.struct(-F.col("stay_rows"), -F.col("monthly_rows"), H)).alias("standard_name")
    return names.join(names.groupBy("_group").agg(best), "_group").select(
        H, "standard_name", (F.col(H) != F.col("standard_name")).alias("is_variant"), "stay_rows", "monthly_rows", "list_rows"
    )


# Reference SQL (DuckDB).
MONTHLY_ROLLUP_CHECK_SQL = """
WITH d AS (SELECT hospital_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS n,
                  CAST(sum(total_patients) AS BIGINT) AS p, CAST(sum(deaths) AS BIGINT) AS k FROM daily_cache GROUP BY ALL),
keys AS (SELECT hospital_name, year, month FROM monthly_cache UNION SELECT hospital_name, year, month FROM d)
SELECT hospital_name, year, month, m.total_patients AS monthly_patients, m.deaths AS monthly_deaths, coalesce(d.n, 0) AS n_days,
       d.p AS daily_patients, d.k AS daily_deaths,
       CASE WHEN d.n IS NULL THEN 'no_daily' WHEN m.deaths IS NULL THEN 'no_monthly'
            WHEN (m.total_patients, m.deaths) = (d.p, d.k) THEN 'equal' ELSE 'differs' END AS status
FROM keys LEFT JOIN monthly_cache m USING (hospital_name, year, month) LEFT JOIN d USING (hospital_name, year, month)
"""

HOSPITAL_NAME_AUDIT_SQL = """
WITH n AS (
  SELECT hospital_name, CAST(sum(s) AS BIGINT) AS stay_rows, CAST(sum(m) AS BIGINT) AS monthly_rows, CAST(sum(x) AS BIGINT) AS list_rows
  FROM (SELECT hospital_name, 1 AS s, 0 AS m, 0 AS x FROM icu_stays UNION ALL SELECT hospital_name, 0, 1, 0 FROM monthly_cache
        UNION ALL SELECT hospital_name, 0, 0, 1 FROM exclusion_list)
  WHERE hospital_name IS NOT NULL GROUP BY hospital_name)
SELECT *, hospital_name <> standard_name AS is_variant FROM (
  SELECT *, first_value(hospital_name) OVER (PARTITION BY lower(trim(hospital_name, ' ')) ORDER BY stay_rows DESC, monthly_rows DESC, hospital_name) AS standard_name
  FROM n)
"""
