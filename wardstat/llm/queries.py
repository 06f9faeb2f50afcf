"""Each operator applied to a whole table of a folder, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm import decontamination, divergence, fingerprints, language, lines, mixing, personal_data, sharding, simhash, url_rules
from wardstat.llm.digests import DigestIndex, text_digests
from wardstat.llm.rows import documents, word_count
from wardstat.session import run_dir


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, contiguous by doc_id. A document takes 8 bytes besides its text."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law")
    )
    return sharding.assign_shards(rows, ["doc_id", "text_crc32"]).withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats ten-word windows of benchmark items, and of which."""
    hits = decontamination.benchmark_hits(documents(spark, tables_dir), documents(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def held_out(key: str = "doc_id"):
    """A fixed fifth of the documents, by the checksum of their id, that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the language labels of four fifths of them."""
    docs = documents(spark, tables_dir)
    model = language.learn(docs.filter(~held_out()).select("text", "lang"))
    return docs.select("doc_id", held_out().alias("held_out"), language.identify("text", model, spark).alias("_guess")).select(
        "doc_id", "held_out", F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a training mix takes from each document, in the order in which training first reads them."""
    sized = documents(spark, tables_dir).select("doc_id", "source", word_count().alias("size"))
    return (
        mixing.mix(sized)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"]).alias("taken"),
            F.array_min("copies.position").alias("position"),
        )
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints lie within four bits, directly or through others."""
    groups = simhash.near_duplicates(documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a document's fingerprint survives an edit, and how far it resembles another document's.

    The edit replaces the second half of the text by the beginning of the next
    document, by descending doc_id.
    """
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    length, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    return (
        fingerprints.with_next(docs)
        .withColumn("_edited", edited)
        .withColumn("_signatures", fingerprints.spot_signatures(F.col("_edited")))
        .select(
            "doc_id",
            length.cast("long").alias("n_chars"),
            F.sha2("_edited", 256).alias("edited_sha256"),
            fingerprints.as_text(F.col("signatures")).alias("fingerprint"),
            fingerprints.as_text(F.col("_signatures")).alias("edited_fingerprint"),
            fingerprints.likeness(F.col("signatures"), F.col("_signatures")).alias("near_edited"),
            fingerprints.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
        )
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the curated rules or those mined from them."""
    return url_rules.judge(documents(spark, tables_dir, "pages").select("page_id", "url"))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that occur, word for word or nearly, earlier in the corpus."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return lines.without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail or IP addresses, card or phone numbers.

    The counts and the checksum cover what the patterns find; ``spans`` and
    n_added also have what the model adds.
    """
    docs = documents(spark, tables_dir)
    found = docs.select("doc_id", personal_data.personal_data("text", personal_data.learn(docs), spark).alias("_spans"))
    by_pattern = F.filter("_spans", lambda s: s["by_pattern"])
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long")

    return found.withColumns(
        {f"n_{kind}": count(kind) for kind in personal_data.KINDS}
        | {
            "base_sha256": F.sha2(as_text(by_pattern), 256),
            "spans": as_text(F.col("_spans")),
            "n_added": F.size(F.filter("_spans", lambda s: ~s["by_pattern"])).cast("long"),
        }
    ).drop("_spans")


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words each uses more than the others."""
    return divergence.source_divergence(documents(spark, tables_dir))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts.

    The documents come in two deliveries, the lower half of the ids first; an
    index of digests, new for this run, tells what the second one repeats.
    """
    texts = text_digests(documents(spark, tables_dir))
    first = F.coalesce(F.col("doc_id") <= F.lit(texts.agg(F.percentile_approx("doc_id", 0.5)).first()[0]), F.lit(False))
    index = DigestIndex(spark, run_dir(spark, "digests"))
    index.add(texts.filter(first))
    index.add(texts.filter(~first))
    labels = index.label(texts)
    index.close()
    return labels.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
