"""Tables and records written for others to read: published stays, and what the dashboard serves."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.columns import first_of_month, month_name
from wardstat.operators import alerts, census, episodes
from wardstat.operators.limits import month_range
from wardstat.sources.ingest import stay_problem

log = logging.getLogger(__name__)
H = "hospital_name"


def publish_stays(stays: DataFrame, folder: str) -> DataFrame:
    """Write each distinct sound stay once to ``published``, and unsound rows with their problem to ``quarantine``.

    Both tables are replaced, so a rerun gives the same ones. Returns the
    published stays; the numbers of rows read, published, merged and set apart go to the log.
    """
    spark = stays.sparkSession
    flagged = stays.withColumn("problem", stay_problem())
    episodes.distinct_stays(flagged.filter("problem IS NULL")).write.mode("overwrite").parquet(f"{folder}/published")
    flagged.filter("problem IS NOT NULL").write.mode("overwrite").parquet(f"{folder}/quarantine")
    published = spark.read.parquet(f"{folder}/published")
    rows, sound = published.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_rows"), F.lit(0))).first()
    apart = spark.read.parquet(f"{folder}/quarantine").count()
    log.info("%d stay rows read, %d published, %d merged, %d in quarantine", sound + apart, rows, sound - rows, apart)
    return published


def dashboard_export(monthly: DataFrame, stays: DataFrame, path: str, start="2024-11-19", end="2025-11-19", as_of=None) -> DataFrame:
    """Write the dashboard's JSON records: each model's alerts, each hospital's stored months and its daily bed days.

    A record is what the dashboard loads at once, so a model's alerts, one per hospital at most, form one array.
    """

    def records(resource: str, rows: DataFrame, name: str, order: str, body) -> DataFrame:
        fields = [c for c in rows.columns if c not in (order, "model_id")]
        grouped = rows.groupBy(name).agg(F.array_sort(F.collect_list(F.struct(order, F.struct(*fields).alias("item")))).alias("_sorted"))
        return grouped.select(F.lit(resource).alias("resource"), F.col(name).alias("name"), body(F.col("_sorted.item")).alias("json"))

    found = alerts.evaluate_models(monthly, stays, as_of)
    fired = records("alerts", found, "model_id", "rank", lambda items: items)
    models = monthly.sparkSession.createDataFrame([(m.model_id,) for m in alerts.MODELS], "name string")
    results = F.coalesce("json", F.array().cast(fired.schema["json"].dataType))
    served = models.join(fired, "name", "left").select(
        F.lit("alerts").alias("resource"), "name", F.to_json(F.struct(F.col("name").alias("model_id"), results.alias("results"))).alias("json")
    )
    months = month_range(monthly, start, end).select(
        first_of_month("year", "month").alias("_period"), H, "year", "month", "total_patients", "deaths", "mortality_rate"
    ).withColumn("month_name", month_name("_period"))
    raw = records("raw_data", months, H, "_period", F.to_json)
    days = census.bed_days(stays, start, end, as_of).withColumn("_date", F.col("date"))
    beds = records("bed_days", days, H, "_date", lambda items: F.to_json(F.struct(items.alias("daily_pbd"))))
    reduce(DataFrame.union, [served, raw, beds]).write.mode("overwrite").json(path)
    return monthly.sparkSession.read.schema("resource string, name string, json string").json(path)
