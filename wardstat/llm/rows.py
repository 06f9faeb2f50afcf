"""Small helpers on document rows that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_count(text: str = "text") -> Column:
    """Number of words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def one_row_per_id(rows: DataFrame, *order: Column | str, key: str = "doc_id") -> DataFrame:
    """Keep one row of each ``key``, the first by ``order``.

    The rows stay partitioned by ``key``, so a join on it needs no further shuffle.
    """
    first = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("_nth", F.row_number().over(first)).filter("_nth = 1").drop("_nth")
