"""Distinct patients of any range of months, from one stored summary per hospital and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.mortality import DISCHARGE

H = "hospital_name"
DETAIL = 14  # 2^14 registers: counts are off by less than 1 % in most cases


def write_patient_summaries(stays: DataFrame, path: str) -> DataFrame:
    """Store the rows and a sketch of the distinct patients of each hospital and discharge month; returns the table."""
    month = F.trunc(F.to_date(DISCHARGE), "month").alias("month")
    rows = stays.filter(F.col(DISCHARGE).isNotNull()).groupBy(H, month)
    rows.agg(F.count(F.lit(1)).alias("stays"), F.hll_sketch_agg("patient_id", F.lit(DETAIL)).alias("patients")).write.mode("overwrite").parquet(path)
    return stays.sparkSession.read.schema(f"{H} string, month date, stays long, patients binary").parquet(path)


def rolling_patients(summaries: DataFrame, n_months: int = 12) -> DataFrame:
    """Rows and distinct patients in the ``n_months`` months up to each month that has rows.

    Each summary counts towards its own month and those after it, where sketches are merged.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(n_months - 1))).alias("later")
    parts = summaries.select(H, "month", "stays", "patients", later).withColumn("month", F.add_months("month", F.col("later")))
    sums = parts.groupBy(H, "month").agg(F.sum("stays").alias("stays"), F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"), F.min("later").alias("first"))
    return sums.filter("first = 0").drop("first")
