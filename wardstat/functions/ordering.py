"""Positions in a global order without funnelling the rows through one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """Add consecutive 1-based positions in the order of ``order`` (a unique key).

    The rows are range-partitioned and sorted on the key, so each task holds
    one slice of the order and numbers its own rows; the checkpoint fixes the
    slices and the numbers. Only the slice sizes (one row per task) meet in one
    place, to give each slice its offset.
    """
    shared_dir(df.sparkSession)
    cols = [F.col(c).asc_nulls_first() for c in order]
    sliced = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_id", _LOCAL_BITS)
    sizes = sliced.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
    )
    local = F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = sliced.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("long")).drop("_part", "_offset", "_id")


def rank_within(
    df: DataFrame, group: list[str], order: list[str], name: str = "rank", max_groups: int | None = None
) -> DataFrame:
    """Add 1-based ranks inside each group, in the ascending order of ``order`` (unique per group).

    Positions are taken in the global order (group, order) by
    :func:`with_position`; a group's rank is its row's position minus the
    group's first position. Only one row per group (its first position) is
    joined back: broadcast when the caller bounds the number of groups
    (``max_groups``) or a count proves them few.
    """
    positioned = with_position(df, group + order, "_seq")
    firsts = positioned.groupBy(*group).agg(F.min("_seq").alias("_first"))
    small = F.broadcast(firsts) if max_groups is not None and max_groups <= 1_000_000 else bounded_broadcast(firsts)
    ranked = positioned.join(small, group)
    return ranked.withColumn(name, (F.col("_seq") - F.col("_first") + F.lit(1)).cast("int")).drop("_seq", "_first")


def bounded_broadcast(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Broadcast ``df`` when a measurement proves it small; otherwise leave the join to a shuffle.

    One aggregate adds up the text of all columns and 16 bytes for each value.
    """
    texts = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(16) for c in df.columns]
    size = df.agg(F.sum(reduce(lambda a, b: a + b, texts).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
