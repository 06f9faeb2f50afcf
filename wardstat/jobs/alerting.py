"""Alert delivery jobs: outbox tables, CSV export, JSON export and the nightly cycle.

Messages are not sent from Spark. Jobs write them to an outbox table, one
row per message, partitioned by run; a sender reads a run's rows in rank
order. Each job returns the rows of its own run, read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.jobs import refresh
from wardstat.operators import alerts, messages
from wardstat.sources.store import Store


def _write_run(rows: DataFrame, outbox: str) -> DataFrame:
    run_id = uuid.uuid4().hex
    rows.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(outbox)
    back = rows.sparkSession.read.schema(rows.schema).parquet(f"{outbox}/run_id={run_id}")
    return back.select(*rows.columns)


def gated_alerts(monthly: DataFrame, stays: DataFrame, model_id: str = "model10", as_of=None) -> DataFrame:
    """One model's alerts kept by the death-increase gate, ranked among the kept ones."""
    return alerts.evaluate_models(monthly, stays, as_of, [model_id], gated=True)


def alert_digest(monthly: DataFrame, stays: DataFrame, outbox: str, model_id: str = "model10", as_of=None) -> DataFrame:
    """Write one model's gated alerts as outbox message rows: header, blocks, summary or all-clear."""
    rows = messages.digest_rows(gated_alerts(monthly, stays, model_id, as_of), model_id)
    return _write_run(rows, outbox)


def alert_run(monthly: DataFrame, stays: DataFrame, outbox: str, model_id: str = "model10", as_of=None) -> DataFrame:
    """Write one model's gated alerts with a per-run summary row to the outbox."""
    rows = messages.run_rows(gated_alerts(monthly, stays, model_id, as_of), model_id)
    return _write_run(rows, outbox)


def alerts_csv(monthly: DataFrame, stays: DataFrame, path: str, model_id: str = "model10", as_of=None) -> DataFrame:
    """Write one model's alerts as CSV files in rank order, each with a header line; returns the fields written."""
    values = refresh._fixed(messages.csv_values(alerts.model_alerts(monthly, stays, model_id, as_of), model_id))
    options = {"header": True, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    values.orderBy("rank").drop("rank").write.mode("overwrite").options(**options).csv(path)
    return messages.csv_rows(values)


def results_json(monthly: DataFrame, path: str, start="2024-11-19", end="2025-11-19") -> DataFrame:
    """Write one JSON record per hospital (its series and statistics); returns the records read back."""
    records = messages.results_json(monthly, start, end)
    records.write.mode("overwrite").json(path)
    return records.sparkSession.read.schema("hospital_name string, json string").json(path)


def scheduled_cycle(store: Store, stays: DataFrame, outbox: str, run_date=None, alert_weekday: int = 0) -> DataFrame:
    """The nightly run: refresh yesterday, resync its month, and on Mondays push the model 10 digest.

    Steps run in order and each sees the tables the earlier ones wrote; an
    error in a step stops the cycle. Returns one row per step run with the
    number of rows the step returned.
    """
    run_date = cal.as_date(run_date, dt.date(2025, 11, 20))
    day = run_date - dt.timedelta(days=1)
    steps: list[tuple[str, str, int]] = []
    n = refresh.daily_refresh(store, stays, day).count()
    steps.append(("daily_refresh", day.isoformat(), n))
    n = refresh.month_sync(store, stays, day.year, day.month, overwrite=True, as_of=day).count()
    steps.append(("month_sync", f"{day.year:04d}-{day.month:02d}", n))
    if run_date.weekday() == alert_weekday:
        n = alert_digest(store.monthly.read(), stays, outbox, "model10", day).count()
        steps.append(("alert_digest", day.isoformat(), n))
    return store.spark.createDataFrame(steps, "step string, target string, rows_returned bigint")


