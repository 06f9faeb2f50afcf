"""Batch jobs that keep the stored tables current.

Each job takes the stays as a DataFrame and a :class:`~wardstat.sources.store.Store`,
writes through keyed upserts, and returns a DataFrame of what it did. The
aggregates a job both writes and returns are checkpointed once, so the write
and the returned rows come from the same computation, and rows labelled
against the stored table are fixed before the table changes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.operators import census, limits, mortality
from wardstat.operators.mortality import DEFAULT_AS_OF
from wardstat.session import shared_dir
from wardstat.sources.store import Store

log = logging.getLogger(__name__)
H = "hospital_name"


def _fixed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _report(table: str, report) -> None:
    if report.rejected:
        log.warning("%s: %d incoming rows with a NULL key were rejected", table, report.rejected)
    log.info("%s: %d rows written", table, report.written)


def refresh_statistics(store: Store, k: float = limits.SD_MULTIPLIER) -> DataFrame:
    """Recompute every hospital's control limits from the stored monthly table and upsert them."""
    _report("limits", store.limits.upsert(limits.hospital_statistics(store.monthly.read(), k)))
    return store.limits.read()


def backfill_history(store: Store, stays: DataFrame) -> DataFrame:
    """Rebuild monthly mortality from all stays, upsert it, then refresh every control limit.

    Returns the monthly aggregate, NULL hospitals included (they are not written).
    """
    monthly = _fixed(mortality.monthly_mortality(stays))
    _report("monthly", store.monthly.upsert(monthly, fixed=True))
    refresh_statistics(store)
    return monthly


def daily_refresh(store: Store, stays: DataFrame, target_date=None, k: float = limits.SD_MULTIPLIER) -> DataFrame:
    """One day's update: daily rows, month-end rollup, control limits, then the day's breaches.

    With no discharges on the day nothing is written and no row is returned.
    """
    day = cal.as_date(target_date, DEFAULT_AS_OF)
    day_rows = _fixed(mortality.daily_mortality(stays, day))
    empty = store.spark.createDataFrame([], "hospital_name string, date date, mortality_rate double, threshold double")
    if day_rows.isEmpty():
        log.info("no discharges on %s; nothing written", day)
        return empty
    _report("daily", store.daily.upsert(day_rows, fixed=True))
    if cal.is_month_end(day):
        days = store.daily.read_days(day.replace(day=1), day)
        rollup = _fixed(mortality.daily_to_monthly(days, store.monthly.read(), day))
        _report("monthly", store.monthly.upsert(rollup, fixed=True))
    refresh_statistics(store, k)
    return _fixed(limits.daily_breaches(store.daily.read_days(day, day), store.limits.read(), day))


def sync_diff(stays: DataFrame, monthly: DataFrame, year: int = 2025, month: int = 10, as_of=None) -> DataFrame:
    """One month's fresh cohort aggregate beside the stored row of the same key, labelled new or updated."""
    incoming = mortality.month_mortality_all(stays, year, month, as_of).filter(F.col(H).isNotNull())
    stored = monthly.filter((F.col("year") == year) & (F.col("month") == month)).select(
        H, F.col("total_patients").alias("stored_total"), F.col("deaths").alias("stored_deaths"), F.lit(True).alias("_stored")
    )
    joined = incoming.join(stored, H, "left")
    return joined.select(
        H,
        "total_patients",
        "deaths",
        "mortality_rate",
        "stored_total",
        "stored_deaths",
        F.when(F.col("_stored"), "updated").otherwise("new").alias("change"),
    )


def month_sync(store: Store, stays: DataFrame, year: int | None = None, month: int | None = None, overwrite: bool = True, as_of=None) -> DataFrame:
    """Aggregate one month's cohort (by default the month of ``as_of``) and merge it into the monthly table.

    Without ``overwrite``, a month that already has stored rows is skipped.
    Returns the merged rows, each labelled 'new' or 'updated' against the
    table as it was before the write. Control limits are not refreshed.
    """
    day = cal.as_date(as_of, DEFAULT_AS_OF)
    year, month = year or day.year, month or day.month
    empty = store.spark.createDataFrame(
        [],
        "hospital_name string, year int, month int, total_patients bigint, deaths bigint, mortality_rate double, change string",
    )
    stored = store.monthly.read()
    if not overwrite and not stored.filter((F.col("year") == year) & (F.col("month") == month)).isEmpty():
        log.info("%04d-%02d is already stored; skipped", year, month)
        return empty
    diff = sync_diff(stays, stored, year, month, as_of)
    labelled = _fixed(
        diff.select(
            H,
            F.lit(year).cast("int").alias("year"),
            F.lit(month).cast("int").alias("month"),
            "total_patients",
            "deaths",
            "mortality_rate",
            "change",
        )
    )
    changes = {r["change"]: r["count"] for r in labelled.groupBy("change").count().collect()}
    _report("monthly", store.monthly.upsert(labelled.drop("change"), fixed=True))
    log.info("%04d-%02d: %d new and %d updated keys", year, month, changes.get("new", 0), changes.get("updated", 0))
    return labelled


def bed_days_refresh(store: Store, stays: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Compute bed days over the capped range and upsert them; returns the computed rows."""
    rows = _fixed(census.bed_days(stays, start, end, as_of))
    _report("bed_days", store.bed_days.upsert(rows, fixed=True))
    return rows


def monthly_upsert(store: Store, stays: DataFrame, year: int = 2025, month: int = 10, as_of=None) -> DataFrame:
    """Merge one month's cohort aggregate into the monthly table; returns the whole table."""
    _report("monthly", store.monthly.upsert(mortality.month_mortality_all(stays, year, month, as_of)))
    return store.monthly.read()


def daily_upsert(store: Store, stays: DataFrame, target_date=None) -> DataFrame:
    """Merge one day's aggregate into the daily table; returns the whole table."""
    _report("daily", store.daily.upsert(mortality.daily_mortality(stays, target_date)))
    return store.daily.read()


def statistics_upsert(store: Store) -> DataFrame:
    """Recompute control limits from the monthly table and write them; returns the whole table."""
    return refresh_statistics(store)


def bed_days_upsert(store: Store, stays: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Merge freshly computed bed days into the bed-days table; returns the whole table."""
    bed_days_refresh(store, stays, start, end, as_of)
    return store.bed_days.read()


# Reference SQL (DuckDB) with the default arguments.
SYNC_DIFF_SQL = """
WITH incoming AS (
  SELECT hospital_name, CAST(count(*) AS BIGINT) AS total_patients,
         CAST(count(*) FILTER (WHERE coalesce(contains(lower(icu_discharge_disposition), 'death'), false)) AS BIGINT) AS deaths
  FROM icu_stays
  WHERE hospital_name IS NOT NULL
    AND timezone('UTC', icu_discharge_date) >= TIMESTAMP '2025-10-01'
    AND timezone('UTC', icu_discharge_date) < TIMESTAMP '2025-11-01'
  GROUP BY hospital_name)
SELECT i.hospital_name, i.total_patients, i.deaths,
       round_even(CAST(i.deaths AS DOUBLE) / i.total_patients * 100 * 100, 0) / 100 AS mortality_rate,
       m.total_patients AS stored_total, m.deaths AS stored_deaths,
       CASE WHEN m.hospital_name IS NULL THEN 'new' ELSE 'updated' END AS change
FROM incoming i LEFT JOIN monthly_cache m ON m.hospital_name = i.hospital_name AND m.year = 2025 AND m.month = 10
"""

MONTH_SYNC_SQL = """
WITH incoming AS (
  SELECT hospital_name, CAST(count(*) AS BIGINT) AS total_patients,
         CAST(count(*) FILTER (WHERE coalesce(contains(lower(icu_discharge_disposition), 'death'), false)) AS BIGINT) AS deaths
  FROM icu_stays
  WHERE hospital_name IS NOT NULL
    AND timezone('UTC', icu_admit_date) >= TIMESTAMP '2025-11-01'
    AND timezone('UTC', icu_admit_date) < TIMESTAMP '2025-12-01'
  GROUP BY hospital_name)
SELECT i.hospital_name, 2025 AS year, 11 AS month, i.total_patients, i.deaths,
       round_even(CAST(i.deaths AS DOUBLE) / i.total_patients * 100 * 100, 0) / 100 AS mortality_rate,
       CASE WHEN m.hospital_name IS NULL THEN 'new' ELSE 'updated' END AS change
FROM incoming i LEFT JOIN monthly_cache m ON m.hospital_name = i.hospital_name AND m.year = 2025 AND m.month = 11
"""

DAILY_REFRESH_SQL = """
WITH fresh AS (
  SELECT hospital_name, CAST(count(*) AS BIGINT) AS n,
         CAST(count(*) FILTER (WHERE coalesce(contains(lower(icu_discharge_disposition), 'death'), false)) AS BIGINT) AS d
  FROM icu_stays
  WHERE hospital_name IS NOT NULL AND CAST(timezone('UTC', icu_discharge_date) AS DATE) = DATE '2025-11-19'
  GROUP BY hospital_name),
day AS (
  SELECT hospital_name, round_even(CAST(d AS DOUBLE) / n * 100 * 100, 0) / 100 AS mortality_rate FROM fresh
  UNION ALL
  SELECT hospital_name, mortality_rate FROM daily_cache
  WHERE date = DATE '2025-11-19' AND hospital_name NOT IN (SELECT hospital_name FROM fresh)),
stats AS (
  SELECT hospital_name,
         CASE WHEN count(mortality_rate) = count(*) THEN avg(mortality_rate) + 3 * stddev_pop(mortality_rate) END AS threshold
  FROM monthly_cache GROUP BY hospital_name
  UNION ALL
  SELECT hospital_name, threshold_3sd FROM limits_cache
  WHERE hospital_name NOT IN (SELECT hospital_name FROM monthly_cache))
SELECT day.hospital_name, DATE '2025-11-19' AS date, day.mortality_rate, stats.threshold
FROM day JOIN stats USING (hospital_name)
WHERE day.mortality_rate - stats.threshold > 1e-9
"""
