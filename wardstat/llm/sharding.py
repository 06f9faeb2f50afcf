"""Contiguous shards of near equal bytes, from prefix sums over an ordered corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.session import shared_dir


def assign_shards(rows: DataFrame, order: list[str], size: str = "size", shards: int = 24) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in the shard's own order).

    The rows are range-partitioned and sorted by ``order`` once, and a
    checkpoint fixes the slices. One total per slice, summed over the slices
    before it, turns each slice's own running sum into a global byte offset. A
    row belongs to the shard in whose equal stretch of bytes its middle lies:
    shards are contiguous, and each is off the equal size by one row at most.

    Pass narrow rows (keys and sizes, not texts). A NULL size counts as 0, rows
    that tie on ``order`` keep any order among themselves, an empty table gives
    an empty result, and input columns named ``shard`` or ``slot`` are replaced.
    """
    shared_dir(rows.sparkSession)
    keys = [F.col(f"_row.{c}").asc_nulls_first() for c in order]
    sliced = (
        rows.select(F.struct("*").alias("_row"), F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("_size"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint()
    )
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (  # one row per slice
        sliced.groupBy("_slice")
        .agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "_slice",
            F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_start"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_nth"),
            F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
        )
    )
    placed = sliced.join(F.broadcast(totals), "_slice")
    running = placed.mapInPandas(_running_sums, placed.schema)
    middle = (F.col("_start") + F.col("_size") / 2) / F.greatest("_total", F.lit(1)) * shards
    cut = running.withColumn("_shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int"))
    firsts = cut.groupBy("_shard").agg(F.min("_nth").alias("_first"))  # one row per shard
    kept = [F.col(f"_row.{c}") for c in rows.columns if c not in ("shard", "slot")]
    return cut.join(F.broadcast(firsts), "_shard").select(
        *kept, F.col("_shard").alias("shard"), (F.col("_nth") - F.col("_first")).alias("slot")
    )


def _running_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Move each row's slice offset on by the rows before it in the slice."""
    size, count = 0, 0
    for rows in batches:
        if len(rows):
            start = rows["_size"].cumsum() - rows["_size"] + size
            size, count, nth = size + int(rows["_size"].sum()), count + len(rows), range(count, count + len(rows))
            yield rows.assign(_start=rows["_start"] + start, _nth=rows["_nth"] + pd.Series(nth, index=rows.index))


def shard_of(sharded: DataFrame, order: list[str]) -> Column:
    """A column that finds the shard of any row from the first row of each shard.

    ``sharded`` comes from :func:`assign_shards`, with the same ``order``, whose
    values must be unique and not NULL. Only one row per shard is collected, so
    wide rows get their shard where they lie, without a shuffle. Without any rows the shard is NULL.
    """
    firsts = sharded.filter("slot = 0").select(*order, "shard").orderBy("shard").collect()
    if not firsts:
        return F.lit(None).cast("int")
    bounds = F.array(*[F.struct(F.struct(*[F.lit(r[c]).alias(c) for c in order]).alias("first"), F.lit(r["shard"]).alias("shard")) for r in firsts])
    here = F.struct(*order)
    return F.element_at(F.filter(bounds, lambda b: b["first"] <= here), -1)["shard"]
