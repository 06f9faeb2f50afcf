"""The stay stream over the tables of one folder, drained once into a fresh copy of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.session import run_dir, use_utc
from wardstat.sources.store import Store
from wardstat.sources.tables import Tables
from wardstat.streaming.incremental import run_incremental
from wardstat.streaming.occupancy import OccupancyBoard, run_occupancy


def _run(spark: SparkSession, tables_dir: str, name: str, tables: tuple[str, ...]) -> Store:
    use_utc(spark)
    root = run_dir(spark, name)
    stored = Tables(spark, tables_dir)
    store = Store(spark, f"{root}/store").restore(stored, tables)
    run_incremental(spark, stored.path("icu_stays"), store, f"{root}/stream-checkpoint", daily="daily" in tables)
    return store


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _run(spark, tables_dir, "incremental-refresh", ("daily", "monthly"))
    return store.daily.read().drop("created_at")


def incremental_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _run(spark, tables_dir, "incremental-monthly", ("monthly",))
    return store.monthly.read().drop("created_at")


def icu_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(use_utc(spark), "occupancy")
    board = OccupancyBoard(spark, root)
    run_occupancy(spark, Tables(spark, tables_dir).path("icu_stays"), board, f"{root}/stream-checkpoint")
    return board.read()


_FRESH = """
  SELECT hospital_name, {keys}, CAST(count(*) AS BIGINT) AS total_patients,
         CAST(count(*) FILTER (WHERE coalesce(contains(lower(icu_discharge_disposition), 'death'), false)) AS BIGINT) AS deaths
  FROM icu_stays WHERE icu_discharge_date IS NOT NULL AND hospital_name IS NOT NULL
  GROUP BY ALL
"""

# Reference SQL (DuckDB): the tables after the stream drains equal a batch
# recompute of every key the stays touch, with other stored keys unchanged.
INCREMENTAL_REFRESH_SQL = (
    "WITH fresh AS ("
    + _FRESH.format(keys="CAST(timezone('UTC', icu_discharge_date) AS DATE) AS date")
    + """)
SELECT hospital_name, date, total_patients, deaths,
       round_even(CAST(deaths AS DOUBLE) / total_patients * 100 * 100, 0) / 100 AS mortality_rate FROM fresh
UNION ALL
SELECT hospital_name, date, total_patients, deaths, mortality_rate FROM daily_cache d
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.hospital_name = d.hospital_name AND f.date = d.date)
"""
)

INCREMENTAL_MONTHLY_SQL = (
    "WITH fresh AS ("
    + _FRESH.format(
        keys="CAST(year(timezone('UTC', icu_discharge_date)) AS INTEGER) AS year, "
        "CAST(month(timezone('UTC', icu_discharge_date)) AS INTEGER) AS month"
    )
    + """)
SELECT hospital_name, year, month, total_patients, deaths,
       round_even(CAST(deaths AS DOUBLE) / total_patients * 100 * 100, 0) / 100 AS mortality_rate FROM fresh
UNION ALL
SELECT hospital_name, year, month, total_patients, deaths, mortality_rate FROM monthly_cache d
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.hospital_name = d.hospital_name AND f.year = d.year AND f.month = d.month)
"""
)

ICU_OCCUPANCY_SQL = """
WITH s AS (
  SELECT patient_id, hospital_name, icu_admit_date, CAST(timezone('UTC', icu_admit_date) AS DATE) AS a
  FROM icu_stays WHERE icu_admit_date IS NOT NULL GROUP BY ALL HAVING count(icu_discharge_date) = 0)
SELECT hospital_name, count(*) AS occupied, CAST(DATE '2025-11-19' - min(a) AS INTEGER) AS longest_days
FROM s WHERE a BETWEEN DATE '2025-11-19' - 90 AND DATE '2025-11-19' GROUP BY hospital_name
"""
