"""From raw documents to training shards: language, near duplicates, benchmark passages, source mix, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from wardstat.llm import decontamination, language, mixing, sharding, simhash
from wardstat.llm.rows import documents, one_row_per_id
from wardstat.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a learned language: NULL, empty, or no letter."""
    model = language.learn(docs.select("text", "lang"))
    guess = language.identify("text", model, spark)
    return docs.withColumn("_guess", guess).filter(F.col("_guess.lang") != language.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest doc_id, of each near-duplicate group."""
    kept = simhash.near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return one_row_per_id(docs, F.xxhash64("text")).join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, documents(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents to the sources' target shares, and sort them into training order."""
    return mixing.training_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the stored training order into 24 shards of near equal bytes.

    Documents that do not come from files are taken in the order of doc_id.
    """
    order = ["_file", "_row"]
    try:
        placed = docs.withColumns({"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")})
    except AnalysisException:
        placed = docs.withColumns({"_file": F.lit(""), "_row": F.coalesce("doc_id", F.lit(-1))})
    rows = placed.select(*order, F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    cuts = sharding.assign_shards(rows, order)
    return placed.withColumn("shard", sharding.shard_of(cuts, order)).drop(*order)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents``; each stage's result is stored before the next one reads it."""
    docs, out = documents(spark, sf_dir), run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
