"""A training mix whose source weights change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.rows import one_row_per_id, word_count
from wardstat.session import shared_dir

#: Weights over three equal phases of training, given to the sources in turn.
#: They average 5, 2 and 1 and sum to 8 in each phase: the heaviest sources
#: lead at first, the lightest come in late.
PHASES = [[6.0, 5.0, 4.0], [2.0, 2.0, 2.0], [0.0, 1.0, 2.0]]


def source_targets(sized: DataFrame, phases: list[list[float]] = PHASES, repeats: int = 3) -> DataFrame:
    """Words that the mix takes from each source: one row per source.

    Sources in code-point order, NULL last, take the weight schedules of
    ``phases`` in turn. A schedule's integral is its source's weight. The
    weights share out as many words as the corpus has, but no source is asked
    for more than ``repeats`` times its own words; what that frees is shared
    again by weight. ``starts`` holds the share of the source's words that is due
    when each phase begins.

    Sources are as few as the schedules that someone gives them, so the ranking
    over them runs in one task.
    """
    schedules = F.array(*[F.array(*map(F.lit, p)) for p in phases])
    before = Window.orderBy("_full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_phases", F.element_at(schedules, (turn % len(phases) + 1).cast("int")))
        .withColumn("_weight", F.aggregate("_phases", F.lit(0.0), lambda a, x: a + x) / F.size("_phases"))
        .withColumn("_most", F.lit(float(repeats)) * F.col("source_size"))
        # Sources fill up in the order of most / weight. One is full if an equal share of what is left reaches it.
        .withColumn("_full", F.when(F.col("_weight") > 0, F.col("_most") / F.col("_weight")).otherwise(F.lit(float("inf"))))
        .withColumn("_words", F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
        .withColumn("_left", F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_capped", (F.col("_weight") > 0) & (F.col("_words") >= F.col("_full") * F.col("_left")))
        .withColumn("_free", F.sum(F.when(~F.col("_capped"), F.col("_weight")).otherwise(0.0)).over(every))
        .withColumn(
            "_rest", F.sum("source_size").over(every) - F.sum(F.when(F.col("_capped"), F.col("_most")).otherwise(0.0)).over(every)
        )
        .select(
            "source",
            "source_size",
            F.when(F.col("_capped"), F.col("_most"))
            .when(F.col("_weight") > 0, F.least("_most", F.col("_weight") / F.col("_free") * F.col("_rest")))
            .otherwise(0.0)
            .alias("target"),
            F.transform(
                F.sequence(F.lit(0), F.size("_phases")),
                lambda n: F.try_divide(
                    F.aggregate(F.slice("_phases", F.lit(1), n), F.lit(0.0), lambda a, x: a + x), F.col("_weight") * F.size("_phases")
                ),
            ).alias("starts"),
        )
    )


def mix(sized: DataFrame, phases: list[list[float]] = PHASES, repeats: int = 3, buckets: int = 1024) -> DataFrame:
    """Place each document in the mix; ``sized`` has doc_id, source and size (words), one row per document.

    Each source's documents line up in a fixed random order, by a hash of their
    id. The line is read from the start, and again from the start, until the
    source's target is met; the last document may be cut short. The share of
    the target read so far is looked up in the source's cumulative schedule,
    which gives the position in training, from 0 to 1, where it is due.

    Adds source_size, target and ``copies``: one (position, words) for each time
    that the mix reads the document, none if it does not or has no words. A
    source may hold any share of the rows: running sums are taken in ``buckets``
    slices of the hash range, and one total per slice places the slices.
    """
    if buckets & (buckets - 1):
        raise ValueError("buckets must be a power of two")
    shared_dir(sized.sparkSession)
    sized = sized.checkpoint()
    order = F.xxhash64("doc_id", F.lit("mix"))
    rows = sized.withColumn("_order", order).withColumn("_bucket", F.shiftright("_order", 65 - buckets.bit_length()))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    offsets = totals.select(
        F.col("source").alias("_source"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    targets = source_targets(sized, phases, repeats).withColumnRenamed("source", "_source")
    places = offsets.join(targets, offsets["_source"].eqNullSafe(targets["_source"])).drop(targets["_source"])
    inside = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    lined = (
        rows.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(places, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_first", F.col("_offset") + F.col("_before"))
    )

    def copy(n):
        at = F.col("_first") + n * F.col("source_size")
        share = F.try_divide(at, "target")  # no share of nothing: a source without words has no copies
        phase = F.size(F.filter(F.slice("starts", 1, F.size("starts") - 1), lambda s: s <= share))
        start, end = F.get("starts", phase - 1), F.get("starts", phase)
        return F.struct(
            ((phase - 1 + F.try_divide(share - start, end - start)) / (F.size("starts") - 1)).alias("position"),
            F.least("size", F.round("target").cast("long") - at).alias("words"),
        )

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), copy), lambda c: c["words"] > 0)
    return lined.select(*sized.columns, "source_size", "target", copies.alias("copies"))


def training_documents(docs: DataFrame, phases: list[list[float]] = PHASES, repeats: int = 3) -> DataFrame:
    """The documents as training reads them: repeated, cut and range-sorted by their position in the mix.

    Rows that repeat a doc_id count as one document. Documents without words,
    and those that the mix has no room for, are left out.
    """
    narrow = docs.select("doc_id", "source", F.xxhash64("text").alias("_text"), word_count().alias("size"))
    sized = one_row_per_id(narrow, "_text", "source").drop("_text")
    places = mix(sized, phases, repeats).select("doc_id", F.col("size").alias("_size"), F.explode("copies").alias("_copy"))
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("_copy.words").cast("int")), "")
    placed = one_row_per_id(docs, F.xxhash64("text"), "source").join(places, "doc_id")
    read = placed.withColumn("text", F.when(F.col("_copy.words") < F.col("_size"), cut).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        read = read.withColumn("n_chars", F.length("text").cast("long"))
    ordered = read.repartitionByRange("_copy.position", "doc_id").sortWithinPartitions("_copy.position", "doc_id")
    return ordered.select(*docs.columns)
