"""Remove exact copies with a stored index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.session import shared_dir


def text_digests(docs: DataFrame) -> DataFrame:
    """The digest of each text (doc_id, digest, row), which equal texts share.

    Texts are equal if they differ in ASCII white space only; a run of it counts
    as one space. NULL is an empty text. ``row`` tells repeated rows apart.
    """
    shared_dir(docs.sparkSession)
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", F.unhex(F.sha2(plain, 256)).alias("digest"), F.monotonically_increasing_id().alias("row")).checkpoint()


class DigestIndex:
    """The digests of all texts met so far, each with the doc_id that stays.

    It is a table in ``folder``, cut into buckets by digest and sorted within
    them, which outlives the session. A new delivery is compared with it by a merge join
    for which only the delivery's digests are shuffled, never the index. An
    existing index must be opened with the number of buckets that it was made with.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = "digests_" + hashlib.sha256(folder.encode()).hexdigest()[:16]
        place = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
        )

    def close(self) -> None:
        """Take the table out of the session's catalog; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def _joined(self, groups: DataFrame, how: str) -> DataFrame:
        return groups.repartition(self.buckets, "digest").join(self.spark.table(self.table).hint("merge"), "digest", how)

    def add(self, texts: DataFrame) -> None:
        """Append the digests that are new, each with its smallest doc_id.

        ``texts`` comes from :func:`text_digests`. To add a delivery again changes nothing.
        """
        firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        self._joined(firsts, "left_anti").write.insertInto(self.table)

    def label(self, texts: DataFrame) -> DataFrame:
        """Add to rows whose digests were added before: keep_id, group_size (rows of ``texts`` with the digest) and kept.

        A row is kept if it is the one that the index names. Of repeated rows with
        the same doc_id one is kept, and a row without doc_id only if its text never came with one.
        """
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
        groups = self._joined(texts.groupBy("digest").agg(first.alias("_first"), F.count(F.lit(1)).alias("group_size")), "inner").checkpoint()
        # Fewer than a thousand digests can have over a thousandth of the rows each. Their rows stay where they are.
        often = F.broadcast(groups.filter(F.col("group_size") * 1000 > texts.count()))
        named = texts.join(often, "digest").unionByName(texts.join(often, "digest", "left_anti").join(groups, "digest"))
        kept = (F.col("row") == F.col("_first")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return named.withColumn("kept", kept).drop("_first")
