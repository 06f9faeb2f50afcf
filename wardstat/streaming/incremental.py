"""Keep the daily and monthly mortality tables current from arriving stay files.

The stay table is read as a stream of files, where it lies. Rows carry no
stay key and a stay changes when it is discharged, so running sums would double
count re-sent rows. Each micro-batch is therefore used only to find the keys it
touches, (hospital, discharge day) and (hospital, discharge month); those keys
are recomputed from every row that has landed so far and upserted. A recomputed
key is never incremented, so replaying a batch after a failure, or cutting the
stream into batches of other sizes, gives the same tables as a batch recompute.
The stream's checkpoint records which files were processed, so a restart
neither skips nor repeats a file.
"""

from __future__ import annotations

import logging
import operator
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.functions.columns import is_death, month_index, rate_2dp
from wardstat.operators.mortality import DISCHARGE, DISPOSITION
from wardstat.sources import schemas
from wardstat.sources.store import Store, is_file, url_path

log = logging.getLogger(__name__)
H = "hospital_name"


def in_months(ts: str, months: list[int]) -> Column:
    """The timestamp falls into one of these months (sorted indexes); months in a row make one range."""
    ranges = [[months[0], months[0]]]
    for month in months[1:]:
        if month == ranges[-1][1] + 1:
            ranges[-1][1] = month
        else:
            ranges.append([month, month])
    return reduce(operator.or_, [cal.ts_in_days(ts, cal.idx_first_day(a), cal.idx_last_day(b)) for a, b in ranges])


def day_totals(stays: DataFrame, touched: DataFrame) -> DataFrame:
    """Stays and deaths of each discharge day in the hospital months that ``touched`` (hospital_name, date) falls into.

    ``is_touched`` marks the days of ``touched`` itself. Only stays of the
    months touched are read, so one late row doesn't reopen the time since. They are summed up
    per day before any join, so only one row per hospital and day is shuffled.
    """
    touched_months = sorted(r[0] for r in touched.select(month_index(F.year("date"), F.month("date"))).distinct().collect())
    days = (
        stays.filter(in_months(DISCHARGE, touched_months) & F.col(H).isNotNull())
        .groupBy(H, F.to_date(DISCHARGE).alias("date"))
        .agg(F.count(F.lit(1)).alias("total_patients"), F.count_if(is_death(DISPOSITION)).alias("deaths"))
        .withColumns({"year": F.year("date"), "month": F.month("date")})
    )
    months = touched.select(H, F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    marked = touched.select(H, "date", F.lit(True).alias("is_touched"))
    return days.join(months, [H, "year", "month"], "left_semi").join(marked, [H, "date"], "left")


def refresh_batch(batch: DataFrame, stays: DataFrame, store: Store, daily: bool, monthly: bool) -> None:
    """Recompute and upsert every key that ``batch`` touches, from all landed ``stays``."""
    dated = batch.filter(F.col(DISCHARGE).isNotNull() & F.col(H).isNotNull())
    touched = dated.select(H, F.to_date(DISCHARGE).alias("date")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if touched.isEmpty():
            return
        days = day_totals(stays, touched).persist(StorageLevel.MEMORY_AND_DISK)  # counts, no stay rows
        try:
            rate = rate_2dp("deaths", "total_patients")
            if daily:
                store.daily.upsert(days.filter("is_touched").withColumn("mortality_rate", rate), fixed=True)
            if monthly:
                totals = days.groupBy(H, "year", "month").agg(F.sum("total_patients").alias("total_patients"), F.sum("deaths").alias("deaths"))
                store.monthly.upsert(totals.withColumn("mortality_rate", rate), fixed=True)
        finally:
            days.unpersist()
    finally:
        touched.unpersist()


def stay_stream(spark: SparkSession, stays_path: str, files_per_batch: int) -> DataFrame:
    """The stay rows of one file, or of all files that land in a folder and its sub-folders, as a stream."""
    options = {"maxFilesPerTrigger": str(files_per_batch), "recursiveFileLookup": "true"}
    source = spark.readStream.schema(schemas.STAYS)
    if not is_file(spark, stays_path):
        return source.options(**options).parquet(stays_path)
    # A stream reads folders only, and the folder may hold files of the same name further down.
    folder, _, name = stays_path.rpartition("/")
    found = source.options(pathGlobFilter=name, **options).parquet(folder)
    return found.filter(F.parse_url("_metadata.file_path", F.lit("PATH")) == url_path(spark, stays_path))


def run_incremental(
    spark: SparkSession,
    stays_path: str,
    store: Store,
    checkpoint: str,
    files_per_batch: int = 1000,
    daily: bool = True,
    monthly: bool = True,
) -> None:
    """Process every stay file of ``stays_path`` that the checkpoint has not seen, then stop.

    Runs with an available-now trigger: a scheduled run drains what has
    arrived, in batches of up to ``files_per_batch`` files, and returns. Large
    batches are cheaper, as each one reads the landed stays of its months again.
    ``stays_path`` is one file, or a folder in which files land directly or in
    sub-folders (one per delivery).
    """
    source = stay_stream(spark, stays_path, files_per_batch)
    deep = {"recursiveFileLookup": str(not is_file(spark, stays_path))}

    def process(batch: DataFrame, epoch_id: int) -> None:
        log.info("stay batch %d", epoch_id)
        landed = spark.read.schema(schemas.STAYS).options(**deep).parquet(stays_path)
        refresh_batch(batch, landed, store, daily, monthly)

    query = (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stay stream failed: {query.exception()}")
