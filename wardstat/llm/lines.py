"""Remove lines that repeat, word for word or nearly, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardstat.llm.components import connected_components
from wardstat.llm.decontamination import NORMAL
from wardstat.llm.marks import is_marked, marks_of
from wardstat.llm.passages import MIX
from wardstat.llm.simhash import by_tile, close_pairs, in_tiles, unite
from wardstat.session import shared_dir

LINE_NORMAL = NORMAL[:10] + b"\n" + NORMAL[11:]  # keeps the ends of lines
LINES = "id long, doc long, line int, key long, blocks array<long>"
BLOCKS = 8  # that stand for a line, on average
SHORT = 9  # words; such lines have a block for each word left out
COUNTED = 255  # words that a counter of one byte can take
SIDE_BY_SIDE = 1 << 21  # rows of the distance matrices that are computed together
TOGETHER = 40_000  # lines that are compared in one go
FEW = 10_000  # pairs of them
LOOK = 32  # columns of the distance matrices after which those that have grown too large are left


def without_repeated_lines(docs: DataFrame, radius: int = 20, similarity: float = 0.8) -> DataFrame:
    """Keep one occurrence of each group of like lines, the first by doc_id and line; drop the others.

    ``docs`` has doc_id and text; all other columns are kept, and n_lines and
    n_removed are added (columns of these names are replaced). Lines end with a
    newline and are compared by their words: ASCII letters in lower case,
    digits, and all characters beyond ASCII. Lines without words stay. Two lines
    are alike if they share a block of unchanged words, the SimHashes of their words differ in at most
    ``radius`` bits, and an edit similarity of ``similarity`` confirms it; groups connect through
    others.

    A NULL text stays NULL, with no lines. Rows that repeat both doc_id and text
    are one document, and keep the same lines. A NULL doc_id comes first.
    """
    shared_dir(docs.sparkSession)
    docs = docs.withColumn("_doc", F.xxhash64("doc_id", "text"))
    rows = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.col("_doc").alias("doc"), "text")
    lines = rows.mapInArrow(_lines_of, LINES).checkpoint()
    lines = lines.withColumn("place", F.struct("id", "doc", "line"))
    distinct = lines.groupBy("key").agg(F.min("place").alias("first"), F.count("key").alias("times"), F.first("blocks").alias("blocks")).checkpoint()
    groups = connected_components(_links(docs, distinct, radius, similarity)).withColumnRenamed("node", "key")
    groups = groups.union(groups.select("component", "component").distinct())  # the smallest node of a component has no row yet
    # One row for each repeated line: its text's hash and the occurrence that its group keeps.
    members = distinct.join(groups, "key", "left").filter("times > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "key"))
    kept = members.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = members.join(kept, "component").select(F.col("key").alias("_key"), "kept").checkpoint()
    surplus = lines.join(repeated, F.col("key") == F.col("_key")).filter("place <> kept")
    removed = surplus.groupBy(F.col("place.doc").alias("_of")).agg(F.collect_set("place.line").alias("_removed"))
    return (
        docs.join(removed, F.col("_doc") == F.col("_of"), "left")
        .withColumn("n_lines", F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)))
        .withColumn("n_removed", F.greatest(F.size(F.coalesce("_removed", F.array())), F.lit(0)))
        .withColumn("text", _without("text", "_removed"))
        .drop("_doc", "_of", "_removed")
    )


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text, lines):
        if text is None or lines is None or not len(lines):
            return text
        gone = set(lines)
        return "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)

    return pd.Series([cut(t, r) for t, r in zip(texts, removed)], dtype=object)


def _links(docs: DataFrame, distinct: DataFrame, radius: int, similarity: float) -> DataFrame:
    """Links (a, b) between the keys of like lines.

    Few changes leave some of a line's blocks as they were, so like lines meet
    in a block. Most blocks belong to one line only, and are left out first. Only lines that share one are
    fetched again, to be compared by SimHash and then in full.
    """
    context = docs.sparkSession.sparkContext
    times = distinct.select(F.explode(F.array_distinct("blocks")).alias("block")).groupBy("block").count()
    shared = context.broadcast(marks_of(times.filter("count > 1").select("block")))
    rows = distinct.select("key", "blocks").mapInPandas(lambda rows: _shared_blocks(rows, shared.value), "node long, block long").distinct()
    rows = rows.withColumn("bucket", F.col("block")).checkpoint()
    tiles = in_tiles(rows, 4096).repartition("tile").sortWithinPartitions("tile")
    near = tiles.mapInPandas(lambda rows: by_tile(rows, _in_company), "node long, block long, tile long")
    near = near.groupBy("node", "tile").agg(F.min("block").alias("block")).checkpoint()
    wanted = context.broadcast(marks_of(near.select("node")))
    texts = docs.select("text").mapInArrow(lambda rows: _fetch(rows, wanted.value), "node long, print long, blocks array<long>, line string")
    texts = texts.groupBy("node").agg(F.first("print").alias("print"), F.first("blocks").alias("blocks"), F.first("line").alias("line"))
    full = near.join(texts, "node").repartition("tile").sortWithinPartitions("tile", "node")
    return full.mapInPandas(lambda rows: by_tile(_gathered(rows), lambda t: _alike(t, radius, similarity)), "a long, b long").distinct()


class Lines:
    """All lines of some texts that have words, in order, with their words in one array of bytes.

    ``text`` is the place of a line's text, ``number`` its own place there, ``size`` its number of words.
    """

    def __init__(self, texts: list[str | None]):
        raw = [(text or "").encode() for text in texts]
        plain = np.frombuffer(b"\n".join([*raw, b""]).translate(LINE_NORMAL), dtype=np.uint8)
        inside = plain > 32
        plain = plain[inside | (plain == 10) | np.concatenate([[False], inside[:-1]])]  # one space is left between words
        edges = np.flatnonzero(np.diff(plain > 32, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        upto = np.searchsorted(self.starts, np.flatnonzero(plain == 10))
        sizes = np.diff(upto, prepend=0)
        having = np.flatnonzero(sizes)
        each = np.array([text.count(b"\n") + 1 for text in raw], dtype=int)
        self.text = np.repeat(np.arange(len(raw)), each)[having]
        self.number = (np.arange(len(sizes)) - np.repeat(np.cumsum(each) - each, each))[having]
        self.size, self.first = sizes[having], (upto - sizes)[having]
        self.plain = plain.tobytes()
        self.lines = [self.plain[i:j] for i, j in zip(self.starts[self.first].tolist(), self.ends[self.first + self.size - 1].tolist())]

    def hashes(self, chosen: np.ndarray) -> np.ndarray:
        """The XXH64 of each word of the chosen lines."""
        size = self.size[chosen]
        words = np.arange(size.sum()) + np.repeat(self.first[chosen] - np.cumsum(size) + size, size)
        return word_hashes(self.plain, self.starts[words], self.ends[words])


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The XXH64 of each of these parts of a text, for words of the same length at once."""
    prime = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]
    turn = lambda x, n: x << np.uint64(n) | x >> np.uint64(64 - n)
    padded = np.frombuffer(text + bytes(8), dtype=np.uint8)
    eight = np.ndarray(len(text) + 1, dtype="<u8", buffer=padded, strides=(1,))  # the eight bytes from each place on
    sizes = ends - starts
    found = np.empty(len(starts), dtype=np.uint64)
    order = np.argsort(np.minimum(sizes, 32).astype(np.uint8), kind="stable")  # longer words come last, in any order
    upto = np.searchsorted(sizes[order], np.arange(33))
    for size in range(1, 32):
        which = order[upto[size] : upto[size + 1]]
        if not len(which):
            continue
        at, value = starts[which], np.full(len(which), prime[4] + np.uint64(size))
        for _ in range(size // 8):
            value = turn(value ^ turn(eight[at] * prime[1], 31) * prime[0], 27) * prime[0] + prime[3]
            at = at + 8
        if size % 8 >= 4:
            value = turn(value ^ (eight[at] & np.uint64(0xFFFFFFFF)) * prime[0], 23) * prime[1] + prime[2]
            at = at + 4
        for i in range(size % 4):
            value = turn(value ^ padded[at + i] * prime[4], 11) * prime[0]
        value = (value ^ value >> np.uint64(33)) * prime[1]
        value = (value ^ value >> np.uint64(29)) * prime[2]
        found[which] = value ^ value >> np.uint64(32)
    for i in order[upto[32] :]:
        found[i] = xxhash.xxh64_intdigest(text[starts[i] : ends[i]])
    return found


def simhashes(sizes: np.ndarray, each: np.ndarray) -> np.ndarray:
    """The 64-bit SimHash of the different words of each line, as signed longs; ``each`` has the hashes of all words.

    A word counts once, as the most common ones would else make all long lines of a language alike.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(each)
    order = order[np.argsort(owner[order].astype(np.min_scalar_type(len(sizes))), kind="stable")]
    each, owner = each[order], owner[order]
    once = np.concatenate([[True], (each[1:] != each[:-1]) | (owner[1:] != owner[:-1])])[: len(each)]
    each, sizes = each[once], np.bincount(owner[once], minlength=len(sizes))
    prints, firsts = [np.empty(0, dtype="<i8")], np.cumsum(sizes) - sizes
    for low in range(0, len(sizes), 512):
        size, first = sizes[low : low + 512], firsts[low : low + 512] - firsts[low]
        bits = np.unpackbits(each[firsts[low] : firsts[low] + size.sum()].astype("<u8").view(np.uint8), bitorder="little")
        # Eight bits are counted at a time, each in a byte of its own; longer lines are counted in parts.
        parts = np.concatenate([np.arange(f, f + n, COUNTED) for f, n in zip(first, size)])
        having = np.add.reduceat(bits.view("<u8").reshape(-1, 8), parts, axis=0).view(np.uint8)
        having = np.add.reduceat(having, np.searchsorted(parts, first), axis=0, dtype=np.int32)
        prints.append(np.packbits(2 * having > size[:, None], axis=1, bitorder="little").view("<i8")[:, 0])
    return np.concatenate(prints)


def blocks_of(lines: list[bytes], sizes: np.ndarray, each: np.ndarray) -> pa.ListArray:
    """Hashes of parts of each line, of which like lines have one in common; ``each`` has the hashes of all words.

    A long line is known by runs of four words (three if it has fewer than 19),
    namely those whose hash is among the lowest for its length, which are about
    as many for each line. Lines of few words are known by what is left without one of them.
    """
    low_enough = (np.minimum(BLOCKS / sizes, 0.999999) * 2.0**64).astype(np.uint64)
    owners, blocks = [], []
    for run, fit in ((3, (sizes >= SHORT - 1) & (sizes <= 18)), (4, sizes >= 16)):
        chosen, owner = each[np.repeat(fit, sizes)], np.repeat(np.flatnonzero(fit), sizes[fit])
        count = max(len(chosen) - run + 1, 0)
        value = chosen[:count].copy()
        for i in range(1, run):
            value = value * MIX + chosen[i : i + count]
            value ^= value >> np.uint64(32)
        found = np.flatnonzero((value * MIX < low_enough[owner[:count]]) & (owner[:count] == owner[len(owner) - count :]))
        owners.append(owner[found]), blocks.append(value[found])
    short = [(n, lines[n].split(b" ")) for n in np.flatnonzero(sizes <= SHORT).tolist()]
    left = [b" ".join(words[:i] + words[i + 1 :]) for _, words in short for i in range(len(words) + 1)]
    owners.append(np.repeat(np.array([n for n, _ in short], dtype=int), [len(words) + 1 for _, words in short]))
    owner = np.concatenate(owners)
    found = np.concatenate([*blocks, keys_of(left).view(np.uint64)]).view(np.int64)[np.argsort(owner, kind="stable")]
    upto = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(sizes)))])
    return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(found))


def _lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for low in range(0, len(rows), 500):
            part = rows.slice(low, 500)
            found = Lines(part["text"].to_pylist())
            blocks = blocks_of(found.lines, found.size, found.hashes(np.arange(len(found.size))))
            columns = [part["id"].take(pa.array(found.text)), part["doc"].take(pa.array(found.text)), pa.array(found.number, pa.int32()), pa.array(keys_of(found.lines)), blocks]
            yield pa.RecordBatch.from_arrays(columns, ["id", "doc", "line", "key", "blocks"])


def keys_of(lines: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, lines), dtype="<u8", count=len(lines)).view("<i8")


def _fetch(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The lines of all texts that have a mark, with their SimHashes."""
    for rows in batches:
        for low in range(0, len(rows), 500):
            found = Lines(rows.slice(low, 500)["text"].to_pylist())
            keys, once = np.unique(keys_of(found.lines), return_index=True)
            chosen = once[is_marked(keys, marks)]
            lines, sizes, each = [found.lines[i] for i in chosen], found.size[chosen], found.hashes(chosen)
            columns = [pa.array(keys_of(lines)), pa.array(simhashes(sizes, each)), blocks_of(lines, sizes, each), pa.array(lines, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "print", "blocks", "line"])


def _shared_blocks(batches: Iterator[pd.DataFrame], marks: np.ndarray) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if len(rows):
            blocks = np.concatenate(rows["blocks"].to_numpy())
            shared = is_marked(blocks, marks)
            yield pd.DataFrame({"node": np.repeat(rows["key"].to_numpy(), rows["blocks"].map(len))[shared], "block": blocks[shared]})


def _in_company(tiles: pd.DataFrame) -> pd.DataFrame:
    """The rows that are not alone in their tile. Tiles of the same nodes get the same name, as like lines often share several blocks."""
    tiles = tiles[tiles["tile"].duplicated(keep=False)]
    value = tiles["node"].to_numpy().view(np.uint64) * MIX
    value = (value ^ value >> np.uint64(32)) * MIX
    firsts = np.flatnonzero(~tiles["tile"].duplicated())
    sums = np.add.reduceat(value ^ value >> np.uint64(29), firsts) if len(firsts) else value
    return pd.DataFrame({"node": tiles["node"], "block": tiles["block"], "tile": np.repeat(sums.view(np.int64), np.diff(firsts, append=len(tiles)))})


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in larger batches."""
    waiting = []
    for rows in batches:
        waiting.append(rows)
        if sum(map(len, waiting)) >= TOGETHER:
            yield pd.concat(waiting, ignore_index=True)
            waiting = []
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def _alike(tiles: pd.DataFrame, radius: int, similarity: float) -> pd.DataFrame:
    """Links from what is alike in each tile to the first of it; lines already connected are not compared again.

    Lines that share several blocks are compared only where they meet in the lowest one.
    """
    nodes, lines, ids = (tiles[c].to_numpy() for c in ("node", "line", "tile"))
    ends = np.searchsorted(ids, ids, side="right")
    meet_below = _lower_blocks(ends, tiles["blocks"].to_numpy(), tiles["block"].to_numpy())
    size = np.array([len(line) for line in lines])
    root = np.arange(len(tiles))
    for a, b in close_pairs(tiles["print"].to_numpy().view(np.uint64), ends, radius):
        fit = np.minimum(size[a], size[b]) >= similarity * np.maximum(size[a], size[b])
        a, b = a[fit], b[fit]
        here = ~meet_below(a, b)
        a, b = a[here], b[here]
        at_once = 1  # pairs of each group; more after each round, and all once they are few, as a round takes its time for any number
        while len(a):
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            if at_once > 1 and len(a) <= FEW:
                at_once = FEW
            order = np.argsort(root[a], kind="stable")
            group = root[a][order]
            tried = order[np.arange(len(order)) - np.searchsorted(group, group) < at_once]
            good = tried[edit_similarities([(lines[a[i]], lines[b[i]]) for i in tried], similarity) >= similarity]
            unite(root, a[good], b[good])
            a, b, at_once = np.delete(a, tried), np.delete(b, tried), 16 * at_once
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})


def _lower_blocks(ends: np.ndarray, blocks: np.ndarray, here: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Tells for pairs of rows of a tile whether they share a block lower than the one they meet in; ``ends`` has the end of each row's tile.

    The lower blocks that rows of a tile share are numbered, the most common first. Each row has a bit for each of them.
    """
    owner, block = np.repeat(np.arange(len(blocks)), [len(b) for b in blocks]), np.concatenate([here[:0], *blocks])
    lower = block < here[owner]
    owner, block = owner[lower], block[lower]
    order = np.lexsort((block, ends[owner]))
    owner, block = owner[order], block[order]
    firsts = np.flatnonzero((np.diff(block, prepend=0) != 0) | (np.diff(ends[owner], prepend=0) != 0))
    times, tile = np.diff(firsts, append=len(block)), ends[owner[firsts]]
    order = np.lexsort((-times, tile))
    order = order[times[order] > 1]
    number = np.full(len(firsts), -1)
    number[order] = np.arange(len(order)) - np.searchsorted(tile[order], tile[order])
    words = -(-(np.searchsorted(tile[order], ends, side="right") - np.searchsorted(tile[order], ends)) // 64)
    start, number = np.cumsum(words) - words, np.repeat(number, times)
    owner, number = owner[number >= 0], number[number >= 0]
    bits = np.zeros(words.sum(), dtype=np.uint64)
    np.bitwise_or.at(bits, start[owner] + number // 64, np.uint64(1) << (number % 64).astype(np.uint64))

    def shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found, word = np.zeros(len(a), dtype=bool), 0
        left = np.flatnonzero(words[a])
        while len(left):
            both = bits[start[a[left]] + word] & bits[start[b[left]] + word] != 0
            found[left[both]] = True
            word += 1
            left = left[~both & (words[a[left]] > word)]
        return found

    return shared


def edit_similarities(pairs: list[tuple[str, str]], enough: float = 0.0) -> np.ndarray:
    """For each pair 1 - Levenshtein distance / length of the longer text; 1 for two empty texts.

    What is below ``enough`` may come out lower than it is, which saves most of the work: texts that
    are alike enough stay near the diagonal of their distance matrix.
    """
    sizes = np.array([(len(a), len(b)) for a, b in pairs], dtype=int).reshape(-1, 2)
    longest = np.maximum(sizes.max(axis=1), 1)
    most = np.minimum(((1 - enough) * longest).astype(int) + 1, longest)
    words = 1 << np.ceil(np.log2(most // 64 + 1)).astype(int)
    found = np.zeros(len(pairs))
    order = np.lexsort((-sizes[:, 1], -words))
    order = order[np.abs(sizes[:, 0] - sizes[:, 1])[order] <= most[order]]
    while len(order):
        # Pairs of about the same length go together, as many as keep the arrays small.
        count = max(1, SIDE_BY_SIDE // (int(sizes[order[0], 1]) + 64 * int(words[order[0]])))
        part = order[:count][words[order[:count]] == words[order[0]]]
        order = order[len(part) :]
        found[part] = 1 - edit_distances([pairs[i] for i in part], most[part]) / longest[part]
    return found


def edit_distances(pairs: list[tuple[str, str]], most: np.ndarray) -> np.ndarray:
    """The Levenshtein distance of each pair of texts, if it is at most ``most``, or else a larger number than that.

    Pairs come by falling length of their second text; lengths differ by ``most`` or less.
    The distance matrices of all pairs grow together, column by column. Of each column only the rows are kept that a path of
    ``most`` edits can reach, as bits of machine words that move down one row with each column. ``up`` has
    the rows where the distance grows from the row above, ``down`` those where it falls. A pair is left as soon as
    all distances of its column are too large, as those of later columns are no smaller.
    """
    n, m = np.array([(len(a), len(b)) for a, b in pairs]).T
    below = (most + n - m) // 2  # rows kept below the diagonal
    rows = 64 * (int(most.max()) // 64 + 1)
    a, b = (np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4") + 1 for texts in zip(*pairs))
    kind = np.min_scalar_type(max(a.max(initial=1), b.max(initial=1)))
    each, ahead = np.arange(len(pairs)), rows - 1 - below
    down_text, along_text = np.zeros((len(pairs), m[0] + rows), dtype=kind), np.zeros((m[0], len(pairs)), dtype=kind)
    down_text[np.repeat(each, n), np.arange(len(a)) + np.repeat(ahead - np.cumsum(n) + n, n)] = a
    along_text[np.arange(len(b)) - np.repeat(np.cumsum(m) - m, m), np.repeat(each, m)] = b

    in_words = lambda bits: np.packbits(bits, axis=1, bitorder="little").view("<u8").T
    row, one, last = np.arange(rows), np.uint64(1), np.uint64(63)
    up = np.ascontiguousarray(in_words(row >= ahead[:, None]))
    down, distance = np.zeros_like(up), below.astype(np.int64)  # of the last row that is kept
    counts, left, found = np.searchsorted(-m, -np.arange(m[0])), each, most + 1
    for t in range(m[0]):
        count = int(counts[t])
        if t % LOOK == LOOK - 1 and count:
            steps = [np.unpackbits(np.ascontiguousarray(bits[:, :count].T).view(np.uint8), axis=1, bitorder="little").view(np.int8) for bits in (up, down)]
            fall = np.cumsum((steps[0] - steps[1])[:, ::-1], axis=1, dtype=np.int16 if rows < 1 << 15 else np.int32).max(axis=1)
            kept = np.ones(len(left), dtype=bool)
            kept[:count] = distance[:count] - np.maximum(fall, 0) <= most[left[:count]]
            if 8 * kept.sum() <= 7 * len(kept):
                left, distance, up, down = left[kept], distance[kept], up[:, kept], down[:, kept]
                down_text, along_text = down_text[kept], along_text[:, kept]
                counts = np.searchsorted(-m[left], -np.arange(m[0]))
                count = int(counts[t])
        if not count:
            break
        same = in_words(down_text[:count, t : t + rows] == along_text[t, :count, None])
        u, d = up[:, :count], down[:, :count]
        total = (same & u) + u
        carry = total < u
        while carry[:-1].any():  # into the next word
            total[1:] += carry[:-1]
            carry[1:] = carry[:-1] & (total[1:] == 0)
            carry[0] = False
        free = (total ^ u) | same | d
        right, fewer = d | ~(free | u), free & u
        distance[:count] += free[-1] >> last == 0
        moved = free >> one
        moved[:-1] |= free[1:] << last
        up[:, :count], down[:, :count] = fewer | ~(moved | right), moved & right
    after = in_words((row >= (ahead + n - m)[left, None]) & (row < rows - 1))  # rows behind the first text's end
    more, fewer = (np.bitwise_count(bits & after).sum(axis=0, dtype=np.int64) for bits in (up, down))
    found[left] = distance - more + fewer
    return found
