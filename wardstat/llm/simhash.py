"""Near duplicates by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.components import connected_components
from wardstat.session import shared_dir

BITS = 64


def fingerprint(text: Column | str, shingle: int = 4) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    Words stand between ASCII white space, with A-Z in lower case. A bit is set
    if more than half of the shingles' XXH64 values (seed 42) have it; a shingle
    counts as often as it occurs. A text of fewer words is one shingle; NULL and
    texts without words give 0.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(F.col(text) if isinstance(text, str) else text)


def simhash(text: str | None, shingle: int = 4) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
    having = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * having > len(hashes), bitorder="little").view("<i8")[0])


class WordHashes(dict):
    """The XXH64 of each word; forgets all words when it has met very many."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > 1 << 19:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or through others.

    Returns doc_id, fingerprint (signed long) and component_id, the smallest
    doc_id of the group, for each row of ``docs`` (doc_id, text). Empty and NULL
    texts share fingerprint 0 and so form a group. Rows without doc_id take
    their group's component_id, which is NULL if no row of it has an id.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint("text", shingle).alias("fingerprint")).checkpoint()
    # Copies meet here, before any comparison: one row stands for all documents of a fingerprint.
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = connected_components(links(distinct.filter("node IS NOT NULL"), radius))
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def links(distinct: DataFrame, radius: int = 4, spare: int = 2, tile: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    The bits fall into ``radius + spare`` blocks. Two fingerprints within the
    radius agree in ``spare`` blocks at least, so each choice of ``spare``
    blocks sends a fingerprint to one bucket, and no link is missed. A bucket of
    more than ``tile`` rows is cut into parts, and each pair of parts is
    compared as a task of its own. The links returned are a spanning forest of
    what each comparison finds, never all pairs.
    """
    edges = [BITS * i // (radius + spare) for i in range(radius + spare + 1)]
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, spare)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    rows = distinct.select("node", "fingerprint", F.explode(keys).alias("bucket"))
    tiles = in_tiles(rows, tile)
    found = tiles.repartition("tile").sortWithinPartitions("tile").mapInPandas(lambda rows: by_tile(rows, lambda tiles: _linked(tiles, radius)), "a long, b long")
    return found.distinct()


def in_tiles(rows: DataFrame, size: int) -> DataFrame:
    """Replace ``bucket`` by ``tile``, so that rows of a bucket still meet, each two in some tile, but no tile grows with its bucket.

    A bucket of more than ``size`` rows or so is cut into parts by ``node``, and
    there is a tile for each pair of parts. A fixed share of the nodes tells how
    large buckets are; an estimate that is off changes the size of tiles, never who meets.
    """
    shared_dir(rows.sparkSession)
    share = 32
    some = rows.filter(F.pmod(F.xxhash64("node", F.lit("size")), F.lit(share)) == 0).groupBy("bucket").count()
    large = some.filter(F.col("count") * share > size).select("bucket", F.ceil(F.col("count") * share / size).alias("parts")).checkpoint()
    if large.count() <= 100_000:  # two numbers a row, so less than 2 MB
        large = F.broadcast(large)
    part = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    return (
        rows.join(large, "bucket", "left")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        .withColumn("tile", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
        .drop("bucket", "parts", "part", "other")
    )


def by_tile(batches: Iterator[pd.DataFrame], compare) -> Iterator[pd.DataFrame]:
    """Apply ``compare`` to whole tiles; rows come sorted by tile, and a tile may go on in the next batch."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        last = int(np.searchsorted(rows["tile"].to_numpy(), rows["tile"].iloc[-1])) if len(rows) else 0
        rest = rows.iloc[last:]
        if last:
            yield compare(rows.iloc[:last])
    if rest is not None and len(rest):
        yield compare(rest)


def _linked(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    tiles, nodes = rows["tile"].to_numpy(), rows["node"].to_numpy()
    ends = np.searchsorted(tiles, tiles, side="right")
    root = np.arange(len(rows))
    for a, b in close_pairs(rows["fingerprint"].to_numpy().view(np.uint64), ends, radius):
        unite(root, a, b)
    low = np.flatnonzero(root != np.arange(len(rows)))
    return pd.DataFrame({"a": nodes[low], "b": nodes[root[low]]})


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int, step: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i < j < ends[i], whose fingerprints differ in at most ``radius`` bits.

    Bit b of all fingerprints lies in plane b, 64 fingerprints to a machine
    word. Each comparison sets one fingerprint against a word of 64 others. Its
    64 distances grow together, plane by plane, in binary counters held
    vertically: one word per counter bit, a carry rippling through them. The
    counters start so high that the distance after the radius overflows them.
    Once all 64 have overflowed, the block is dropped from the planes that follow.
    """
    n = len(prints)
    padded = np.zeros(-(-n // 64) * 64, dtype="<u8")
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    start = np.arange(1, n + 1)
    words = np.where(ends > start, (ends - 1) // 64 - start // 64 + 1, 0)
    upto = np.concatenate([[0], np.cumsum(words)])
    full, one = np.uint64(2**64 - 1), np.uint64(1)
    counters = max(1, radius.bit_length())
    preset = (1 << counters) - 1 - radius
    for low in range(0, int(upto[-1]), step):
        block = np.arange(low, min(low + step, int(upto[-1])))
        row = np.searchsorted(upto, block, side="right") - 1
        word = start[row] // 64 + block - upto[row]
        first = np.clip(start[row] - word * 64, 0, 63).astype(np.uint64)
        left = np.clip(64 - (ends[row] - word * 64), 0, 63).astype(np.uint64)
        alive = (full << first) & (full >> left)
        count = [np.full(len(block), full if preset >> k & 1 else 0, dtype=np.uint64) for k in range(counters)]
        own = prints[row]
        for b in range(BITS):
            carry = planes[b][word] ^ (np.uint64(0) - ((own >> np.uint64(b)) & one))
            for k in range(counters):
                count[k], carry = count[k] ^ carry, count[k] & carry
            alive &= ~carry
            if b % 8 == 7:
                kept = alive != 0
                if not kept.all():
                    row, word, own, alive = row[kept], word[kept], own[kept], alive[kept]
                    count = [c[kept] for c in count]
                if not len(row):
                    break
        if len(row):
            which, lane = np.nonzero(np.unpackbits(alive.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield row[which], word[which] * 64 + lane


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair (a, b); ``root`` names each row's group by its first row."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]
