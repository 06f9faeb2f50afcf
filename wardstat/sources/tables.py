"""Readers for the stay table and the stored aggregate tables.

Every reader returns the declared schema, whatever the physical types in the
files: both timestamp kinds (with and without time zone) are accepted and read
as UTC instants, and a column missing from the files reads as NULL. Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstat.sources import schemas


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = df.schema[field.name].dataType
            c = F.col(field.name)
            cols.append((c if src == field.dataType else c.cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


class Tables:
    """The named tables of one folder, ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def stays(self) -> DataFrame:
        return read_parquet(self.spark, self.path("icu_stays"), schemas.STAYS)

    def monthly(self) -> DataFrame:
        return read_parquet(self.spark, self.path("monthly_cache"), schemas.MONTHLY)

    def daily(self) -> DataFrame:
        return read_parquet(self.spark, self.path("daily_cache"), schemas.DAILY)

    def limits(self) -> DataFrame:
        return read_parquet(self.spark, self.path("limits_cache"), schemas.LIMITS)

    def bed_days(self) -> DataFrame:
        return read_parquet(self.spark, self.path("bed_days_cache"), schemas.BED_DAYS)

    def exclusions(self) -> DataFrame:
        return read_parquet(self.spark, self.path("exclusion_list"), schemas.EXCLUSIONS)
