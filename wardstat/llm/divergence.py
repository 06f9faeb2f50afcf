"""How far the sources of a language differ in the words they use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.session import run_dir

#: ASCII letters in lower case, and a space for each other ASCII character; bytes beyond ASCII stay.
PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
SCALE = 1_000_000_000
SPREAD = 5  # counted for every term besides its occurrences, so that none has a share of 0
LARGE = 9_000_000_000
TEXTS = "lang string, source string, text string"
OCCURRENCES = "lang string, source string, at int, count long, docs long"
TOGETHER = 1 << 22  # terms of documents that are summed in one go


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the shares that terms have in each source of a language: with the other sources, and with the whole language.

    ``docs`` has text, lang and source, where NULL counts as ''. Terms are runs
    of ASCII letters, in lower case, and characters beyond ASCII; a language
    keeps those that occur in ``min_docs`` of its documents. Shares are whole billionths.
    Returns lang, source, part, item, value and rank:

    - part ``pair``: for each other source, the sum over all terms by which the shares differ
    - part ``term``: the ``top`` terms whose share exceeds that in the language, and by how much

    One CountVectorizer finds the terms that are common enough, for any number of
    languages, and only these are counted by source; each language then keeps its
    own. All counts are whole numbers, so results are exact.
    """
    counts, terms, groups = _counts(docs, min_docs)
    sizes = groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("count").alias("n_terms")), ["lang", "source"], "left")
    sizes = sizes.join(terms.groupBy("lang").agg(F.count("term").alias("n_kept")), "lang", "left").na.fill(0, ["total", "n_terms", "n_kept"])
    sizes = sizes.withColumn("unseen", _share(F.lit(0))).checkpoint()  # a row for each source of a language
    shares = counts.join(F.broadcast(sizes), ["lang", "source"]).select("lang", "source", "term", "count", _share(F.col("count")).alias("share"))
    return _pairs(sizes, shares).unionByName(_terms(sizes, counts, shares, top))


def _share(count: Column) -> Column:
    """A term's share, in billionths, of the ``total`` occurrences of all ``n_kept`` terms; NULL if there are none."""
    all_of = F.nullif(F.col("total") + SPREAD * F.col("n_kept"), F.lit(0))
    few = F.call_function("div", (count + SPREAD).cast("long") * F.lit(SCALE).cast("long"), all_of)
    many = F.call_function("div", (count + SPREAD).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), all_of.cast("decimal(20,0)"))
    # Decimals are exact for any count but slow, so they serve only counts whose billionfold exceeds a long.
    return F.lit(1).cast("long") + F.when(count < LARGE, few).otherwise(many)


def _plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its terms, with one space between them."""
    for rows in batches:
        texts = [b" ".join(text.encode().translate(PLAIN).split()) for text in rows["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([rows["lang"], rows["source"], pa.array(texts, pa.binary()).cast(pa.string())], ["lang", "source", "text"])


def _occurrences(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    """How often each term of the vocabulary occurs in a source, and in how many documents, summed over many documents."""
    groups, owners, found, sizes = {}, [], [], []
    for rows in batches:
        terms = pc.split_pattern(rows["text"], " ")
        found.append(pc.index_in(terms.flatten(), vocabulary).fill_null(-1).to_numpy())
        sizes.append(pc.list_value_length(terms).to_numpy())
        owners += [groups.setdefault(names, len(groups)) for names in zip(rows["lang"].to_pylist(), rows["source"].to_pylist())]
        if sum(map(len, found)) >= TOGETHER:
            yield _summed(groups, np.array(owners), np.concatenate(found), np.concatenate(sizes), len(vocabulary))
            groups, owners, found, sizes = {}, [], [], []
    if owners:
        yield _summed(groups, np.array(owners), np.concatenate(found), np.concatenate(sizes), len(vocabulary))


def _summed(groups: dict[tuple[str, str], int], owners: np.ndarray, at: np.ndarray, sizes: np.ndarray, size: int) -> pa.RecordBatch:
    """``owners`` has the group of each document, ``sizes`` its number of terms, and ``at`` all terms, -1 for those not in the vocabulary."""
    doc = np.repeat(np.arange(len(sizes)), sizes)
    at, doc = at[at >= 0].astype(np.int64), doc[at >= 0]
    keys, count = np.unique(owners[doc] * size + at, return_counts=True)
    once = np.sort(doc * size + at)
    doc, at = np.divmod(once[np.diff(once, prepend=-1) > 0], size)
    docs = np.unique(owners[doc] * size + at, return_counts=True)[1]  # of the same keys
    group, at = np.divmod(keys, size)
    lang, source = (pa.array(names, pa.string()).take(pa.array(group)) for names in zip(*groups))
    return pa.RecordBatch.from_arrays([lang, source, pa.array(at, pa.int32()), pa.array(count, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "at", "count", "docs"])


def _counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Occurrences of each term in each source (lang, source, term, count), the terms kept (lang, term), and all sources (lang, source)."""
    spark = docs.sparkSession
    text, lang, source = (F.coalesce(c, F.lit("")) for c in ("text", "lang", "source"))
    plain = run_dir(spark, "plain-texts")
    docs.select(lang.alias("lang"), source.alias("source"), text.alias("text")).mapInArrow(_plain, TEXTS).write.parquet(plain)
    texts = spark.read.schema(TEXTS).parquet(plain)
    rows = texts.filter("text <> ''").select(F.split("text", " ").alias("terms"))
    vocabulary = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_docs), vocabSize=2**31 - 1).fit(rows).vocabulary
    names = spark.createDataFrame(pa.table({"at": pa.array(range(len(vocabulary)), pa.int32()), "term": pa.array(vocabulary, pa.string())}))
    common = spark.sparkContext.broadcast(vocabulary)
    sums = (
        texts.mapInArrow(lambda rows: _occurrences(rows, pa.array(common.value, pa.string())), OCCURRENCES)
        .groupBy("lang", "source", "at")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .checkpoint()
    )
    # What has so many documents in one language has them in all, so the vocabulary lacks nothing that a language keeps.
    terms = sums.groupBy("lang", "at").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).join(names, "at").select("lang", "at", "term").checkpoint()
    counts = sums.join(terms, ["lang", "at"]).select("lang", "source", "term", "count").checkpoint()
    return counts, terms.select("lang", "term"), texts.select("lang", "source").distinct()


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long"), F.row_number().over(by_value).alias("rank"))


def _terms(sizes: DataFrame, counts: DataFrame, shares: DataFrame, top: int) -> DataFrame:
    wholes = sizes.groupBy("lang").agg(F.sum("total").alias("total"), F.first("n_kept").alias("n_kept"))
    usual = counts.groupBy("lang", "term").agg(F.sum("count").alias("count")).join(F.broadcast(wholes), "lang").select("lang", "term", _share(F.col("count")).alias("usual"))
    above = shares.join(usual, ["lang", "term"]).filter("count > 0 AND share > usual")
    return _ranked(above.select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")), "term").filter(F.col("rank") <= top)


def _pairs(sizes: DataFrame, shares: DataFrame) -> DataFrame:
    """The summed differences of each two sources, from the terms that a source has.

    A term that a source lacks has the same share there as all others it lacks.
    So the sum starts as if no term were in both sources, and terms that are in both correct it.
    """
    of = lambda rows, suffix, *shared: rows.select(*shared, *[F.col(c).alias(c + suffix) for c in rows.columns if c not in shared])
    both = of(sizes, "_a", "lang").join(of(sizes, "_b", "lang"), "lang").filter("source_a <> source_b")
    alone = (
        of(shares.groupBy("lang", "source", "share").agg(F.count("term").alias("n")), "_a", "lang")
        .join(F.broadcast(of(sizes.select("lang", "source", "unseen"), "_b", "lang")), "lang")
        .filter("source_a <> source_b")
        .groupBy("lang", "source_a", "source_b")
        .agg(F.sum(F.expr("n_a * abs(share_a - unseen_b)")).alias("alone"))
    )
    unseen = F.broadcast(sizes.select("lang", "source", "unseen"))
    seen = shares.select("lang", "source", "term", "share").join(unseen, ["lang", "source"])
    together = (
        of(seen, "_a", "lang", "term")
        .join(of(seen, "_b", "lang", "term"), ["lang", "term"])
        .filter("source_a < source_b")
        .groupBy("lang", "source_a", "source_b")
        .agg(F.sum(F.expr("abs(share_a - share_b) - abs(share_a - unseen_b) - abs(unseen_a - share_b) + abs(unseen_a - unseen_b)")).alias("together"))
    )
    other_way = lambda rows, name, new: rows.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), F.col(name).alias(new))
    pair = ["lang", "source_a", "source_b"]
    summed = (
        both.join(alone, pair, "left")
        .join(other_way(alone, "alone", "alone_b"), pair, "left")
        .join(together.union(other_way(together, "together", "together")), pair, "left")
        .na.fill(0, ["alone", "alone_b", "together"])
    )
    value = F.expr("alone + alone_b + together + coalesce((n_kept_a - n_terms_a - n_terms_b) * abs(unseen_a - unseen_b), 0)")
    return _ranked(summed.select("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item"), value.alias("value")), "pair")
