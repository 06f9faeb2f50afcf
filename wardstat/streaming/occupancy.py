"""A board of the patients now in each ICU, kept current from arriving stay rows.

A stay may arrive several times, open and closed, in any order. The job keeps
one row for each recent stay, which tells whether any of its rows had a discharge. To
take in a row again changes nothing, so a batch can be repeated after a
failure, and batches of any size give the same board.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstat.functions import calendar as cal
from wardstat.operators.mortality import ADMIT, DEFAULT_AS_OF, DISCHARGE
from wardstat.sources.store import KeyedTable
from wardstat.streaming.incremental import stay_stream

H = "hospital_name"
PARTS = 16


class OccupancyBoard:
    """Stored recent stays and the board made from them, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        part = {"part": F.pmod(F.xxhash64("stay"), F.lit(PARTS)).cast("string")}
        stays = StructType.fromDDL(f"stay string, {H} string, admit_day date, closed boolean")
        self.stays = KeyedTable(spark, os.path.join(root, "recent_stays"), stays, ["stay"], part)
        self.board = os.path.join(root, "board")

    def take_in(self, rows: DataFrame, as_of, max_days: int) -> None:
        """Merge stay rows into the stored stays, forget those older than ``max_days``, and write the board anew."""
        as_of = cal.as_date(as_of, DEFAULT_AS_OF)
        recent = F.col("admit_day") >= F.date_sub(cal.date_lit(as_of), max_days)
        key = F.sha2(F.to_json(F.struct("patient_id", H, F.unix_micros(ADMIT).alias("admit"))), 256)
        new = rows.filter(F.col(ADMIT).isNotNull()).select(key.alias("stay"), H, F.to_date(ADMIT).alias("admit_day"), F.col(DISCHARGE).isNotNull().alias("closed"))
        every = self.stays.read().unionByName(new).filter(recent)
        merged = every.groupBy("stay", H, "admit_day").agg(F.max("closed").alias("closed")).checkpoint()
        self.stays.replace_partitions(merged)
        here = merged.filter(~F.col("closed") & (F.col("admit_day") <= cal.date_lit(as_of)))
        longest = F.datediff(cal.date_lit(as_of), F.min("admit_day"))
        here.groupBy(H).agg(F.count(F.lit(1)).alias("occupied"), longest.alias("longest_days")).write.mode("overwrite").parquet(self.board)

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{H} string, occupied long, longest_days int").parquet(self.board)


def run_occupancy(spark: SparkSession, stays_path: str, board: OccupancyBoard, checkpoint: str, as_of=None, max_days: int = 90, files_per_batch: int = 1000) -> None:
    """Take in every stay file that the checkpoint has not seen, then stop. Patients admitted over ``max_days`` ago don't count."""
    stream = stay_stream(spark, stays_path, files_per_batch)
    query = stream.writeStream.foreachBatch(lambda rows, _: board.take_in(rows, as_of, max_days)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
