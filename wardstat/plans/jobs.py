"""Jobs with their standard arguments, each run against a fresh copy of the stored tables.

The stored tables of ``tables_dir`` (``monthly_cache`` and so on) are
restored into a new store below the session's shared folder, the job writes
there, and the function returns what the job returns. The source folder is
only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.jobs import alerting, publishing, refresh
from wardstat.session import run_dir, use_utc
from wardstat.sources import ingest
from wardstat.sources.store import Store
from wardstat.sources.tables import Tables


def _setup(spark: SparkSession, tables_dir: str, name: str, restore=("monthly", "daily", "limits", "bed_days")):
    use_utc(spark)
    tables = Tables(spark, tables_dir)
    root = run_dir(spark, name)
    store = Store(spark, f"{root}/store").restore(tables, restore)
    return tables, store, root


def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _setup(spark, tables_dir, "backfill", ("monthly", "limits"))
    return refresh.backfill_history(store, tables.stays())


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _setup(spark, tables_dir, "daily-refresh", ("monthly", "daily", "limits"))
    return refresh.daily_refresh(store, tables.stays())


def month_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _setup(spark, tables_dir, "month-sync", ("monthly",))
    return refresh.month_sync(store, tables.stays())


def sync_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(use_utc(spark), tables_dir)
    return refresh.sync_diff(tables.stays(), tables.monthly())


def bed_days_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _setup(spark, tables_dir, "bed-days", ("bed_days",))
    return refresh.bed_days_refresh(store, tables.stays())


def monthly_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _setup(spark, tables_dir, "monthly-upsert", ("monthly",))
    return refresh.monthly_upsert(store, tables.stays())


def daily_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _setup(spark, tables_dir, "daily-upsert", ("daily",))
    return refresh.daily_upsert(store, tables.stays())


def statistics_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, store, _ = _setup(spark, tables_dir, "statistics-upsert", ("monthly", "limits"))
    return refresh.statistics_upsert(store)


def bed_days_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _setup(spark, tables_dir, "bed-days-upsert", ("bed_days",))
    return refresh.bed_days_upsert(store, tables.stays())


def alert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(use_utc(spark), tables_dir)
    return alerting.alert_run(tables.monthly(), tables.stays(), f"{run_dir(spark, 'alert-run')}/outbox")


def alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(use_utc(spark), tables_dir)
    return alerting.alert_digest(tables.monthly(), tables.stays(), f"{run_dir(spark, 'alert-digest')}/outbox")


def alerts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(use_utc(spark), tables_dir)
    return alerting.alerts_csv(tables.monthly(), tables.stays(), f"{run_dir(spark, 'alerts-csv')}/model10.csv")


def results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(use_utc(spark), tables_dir)
    return alerting.results_json(tables.monthly(), f"{run_dir(spark, 'results-json')}/series.json")


def dashboard_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(use_utc(spark), tables_dir)
    return publishing.dashboard_export(tables.monthly(), tables.stays(), f"{run_dir(spark, 'dashboard')}/records.json")


def stays_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publishing.publish_stays(Tables(use_utc(spark), tables_dir).stays(), run_dir(spark, "stays"))


def scheduled_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, root = _setup(spark, tables_dir, "cycle", ("monthly", "daily", "limits"))
    return alerting.scheduled_cycle(store, tables.stays(), f"{root}/outbox")


def stays_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_stays(use_utc(spark), Tables(spark, tables_dir).path("icu_stays"))


def stay_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    stays = ingest.read_stays(use_utc(spark), Tables(spark, tables_dir).path("icu_stays"))
    return ingest.problem_counts(ingest.flag_stays(stays))
