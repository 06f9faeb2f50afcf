"""Find the passages that documents share with benchmark items."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.session import shared_dir

#: ASCII letters in lower case; every other ASCII character but digits separates words.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
HITS = "n_words long, spans array<struct<first:long,last:long,start:long,end:long>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and any character beyond ASCII, as UTF-8."""
    return (text or "").encode().translate(NORMAL).split()


class Automaton:
    """All windows of the items in one Aho-Corasick automaton, so that a text is read once for all of them."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = 10):
        owners: dict[str, set[str | None]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[_spaced(words[i : i + window])].add(item)
        self.machine = ahocorasick.Automaton()
        for pattern, of in owners.items():
            self.machine.add_word(pattern, (pattern.count(" ") - 1, of))
        if owners:
            self.machine.make_automaton()
        self.empty = not owners

    def scan(self, text: str | None) -> tuple[int, list[dict[str, int]], list[str]]:
        """Number of words; the spans hit, by word and by character of the original (ends exclusive); the items found."""
        raw = (text or "").encode().translate(NORMAL)
        words = raw.split()
        if self.empty or not words:
            return len(words), [], []
        spaced = _spaced(words)
        found = list(self.machine.iter(spaced))
        if not found:
            return len(words), [], []
        spaces = np.flatnonzero(np.frombuffer(spaced.encode("latin-1"), dtype=np.uint8) == 32)
        items: set[str | None] = set()
        hit = np.zeros(len(words) + 1, dtype=np.int64)
        for end, (size, of) in found:
            last = int(np.searchsorted(spaces, end))
            hit[last - size] += 1
            hit[last] -= 1
            items |= of
        inside = np.concatenate([[False], np.cumsum(hit[:-1]) > 0, [False]])
        firsts, lasts = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
        places = [m.span() for m in re.finditer(rb"[^ ]+", raw)]
        characters = np.cumsum(np.frombuffer((text or "").encode(), dtype=np.uint8) & 0xC0 != 0x80)  # up to each byte
        spans = [
            {"first": int(a), "last": int(b), "start": int(characters[places[a][0]]) - 1, "end": int(characters[places[b - 1][1] - 1])}
            for a, b in zip(firsts, lasts)
        ]
        return len(words), spans, sorted(i for i in items if i is not None)


def _spaced(words: list[bytes]) -> str:
    """One character for each byte, with a space on either side of every word."""
    return " " + b" ".join(words).decode("latin-1") + " "


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 32 << 20) -> DataFrame:
    """Scan whole texts for windows of ``window`` consecutive words of any benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item of fewer
    words is one window; an item without words never matches. Returns doc_id,
    n_words, n_hit (words inside any window found), spans (the stretches hit: word
    numbers first to last, characters start to end of the original text; ends
    exclusive) and items (the ids found, as sorted strings), one row for each row
    of ``docs``. Items without an id mark words but are not listed.

    The automaton is sent to every executor, so its size is checked first:
    a benchmark of more than ``part_bytes`` of text is split, each part scans all
    documents with an automaton of its own, and their hits are merged.
    """
    scanners = _scanners(benchmark, window, part_bytes)
    rows = docs.select("doc_id", "text")
    if len(scanners) > 1:
        shared_dir(docs.sparkSession)
        rows = rows.withColumn("_row", F.struct("doc_id", F.monotonically_increasing_id().alias("nth"))).checkpoint()
    scans = [rows.withColumn("_hits", scan("text")).drop("text") for scan in scanners]
    if len(scans) == 1:
        found = scans[0].select("doc_id", "_hits.*")
    else:
        every = scans[0]
        for scan in scans[1:]:
            every = every.union(scan)
        found = every.groupBy("_row").agg(
            F.max("_hits.n_words").alias("n_words"),
            F.flatten(F.collect_list("_hits.spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_hits.items")))).alias("items"),
        )
        found = found.select("_row.doc_id", "n_words", _merged("spans").alias("spans"), "items")
    return found.select("doc_id", "n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"]).alias("n_hit"), "spans", "items")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 32 << 20) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no window of any benchmark item; see :func:`benchmark_hits`."""
    scanners = _scanners(benchmark, window, part_bytes)
    for scan in scanners:
        docs = docs.filter(F.size(scan("text")["spans"]) == 0)
        if len(scanners) > 1:  # one automaton in memory at a time
            shared_dir(docs.sparkSession)
            docs = docs.checkpoint()
    return docs


def _scanners(benchmark: DataFrame, window: int, part_bytes: int) -> list:
    """A scanning function for each part of the benchmark; a part has about ``part_bytes`` of text at most."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part"))
    return [
        _scanner(benchmark.sparkSession.sparkContext.broadcast(Automaton([(r["item"], r["text"]) for r in items.filter(F.col("part") == part).collect()], window)))
        for part in range(parts)
    ]


def _scanner(shared):
    @F.pandas_udf(HITS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.scan(t) for t in texts], columns=["n_words", "spans", "items"])

    return scan


def _merged(spans: str):
    """Spans of several scans as one list without overlaps."""

    def add(done, s):
        last = F.try_element_at(done, F.lit(-1))
        touching = (F.size(done) > 0) & (last["last"] >= s["first"])
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], s["last"]).alias("last"), last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(touching, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, F.lit(1), F.lit(0)), add)
