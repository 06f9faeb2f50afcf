"""Find personal data by patterns, and by a model that carries what they find to similar places of a document."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)  # the label of a mention that is no personal data
SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Anything that could be personal data: numbers in groups, and what surrounds an @.
MENTION = re.compile(r"(?<![^\s@])[^\s@]*+@[^\s@]*|[0-9](?:[ ().-]{0,2}[0-9])*+")
HASHED = 512  # places for context words in the model


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all e-mail and IP addresses, card and phone numbers, by kind and start."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            end = domain.end()
            found.append((0, start, end))
        else:
            end = at + 1
        at = text.find("@", end)
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if m.end() - m.start() < 38 and passes_luhn(m[0])]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def passes_luhn(number: str) -> bool:
    """Whether a number has 13 to 19 digits and a right check digit."""
    digits = [int(c) for c in number if c.isdigit()]
    return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


@dataclass
class Mentions:
    """The mentions of one text: their places, labels by pattern (-1: none), features, and links between similar ones."""

    spans: list[tuple[int, int]]
    labels: np.ndarray
    features: np.ndarray
    similar: np.ndarray

    @classmethod
    def of(cls, text: str, known: list[tuple[int, int, int]]) -> Mentions:
        by_start = sorted((start, end, kind) for kind, start, end in known)
        starts, furthest = [s for s, _, _ in by_start], list(accumulate(((e, k) for _, e, k in by_start), max))
        spans, labels, features, groups = [], [], [], {}
        for m in MENTION.finditer(text):
            if m[0] == "@":
                continue
            before = bisect_left(starts, m.end())
            end, kind = furthest[before - 1] if before else (-1, -1)
            labels.append(kind if end > m.start() else -1)
            features.append(_features(text, m))
            for key in _keys(m[0]):
                groups.setdefault(key, []).append(len(spans))
            spans.append(m.span())
        # All of a group hang on one mention, that of a pattern if there is any, so that what is known of it reaches them however many they are.
        links = set()
        for group in groups.values():
            middle = next((i for i in group if labels[i] >= 0), group[0])
            links |= {(min(i, middle), max(i, middle)) for i in group if i != middle}
        return cls(spans, np.array(labels, dtype=int), np.array(features, dtype=int).reshape(-1, 4), np.array(sorted(links), dtype=int).reshape(-1, 2))


def _keys(mention: str) -> list[tuple]:
    """Two mentions are similar if they share a key: the name before an @, the last seven digits, or either half of a long number's digits."""
    if "@" in mention:
        return [("name", mention.split("@")[0].lower())]
    digits = "".join(filter(str.isdigit, mention))
    half = len(digits) // 2
    return [("end", digits[-7:])] * (len(digits) >= 7) + [(i, len(digits), part) for i, part in enumerate((digits[:half], digits[half:])) if len(digits) >= 10]


def _features(text: str, m: re.Match) -> list[int]:
    """The number of digits, the characters between them, and the words before and after.

    What the patterns themselves ask for, such as a + or a check digit, is left out: the model must do without it.
    """
    mention = m[0]
    digits = min(sum(map(str.isdigit, mention)), 31)
    marks = sum(1 << i for i, mark in enumerate(" -.(@") if mark in mention)
    before, after = text[max(0, m.start() - 30) : m.start()].split(), text[m.end() : m.end() + 30].split()
    words = [zlib.crc32(w[0].lower().encode()) % HASHED if w else 0 for w in (before[-1:], after[:1])]
    return [digits, 32 + marks, 64 + words[0], 64 + HASHED + words[1]]


@dataclass
class SkipChainModel:
    """Log potentials: ``nodes[feature, label]``, ``chain[label, next label]`` and ``same[label]`` for similar mentions that agree."""

    nodes: np.ndarray
    chain: np.ndarray
    same: np.ndarray

    def beliefs(self, mentions: Mentions, rounds: int = 10) -> np.ndarray:
        """The probability of each label for each mention, by loopy message passing.

        Neighbours in the text and similar mentions, however far apart, send
        each other what they know. Mentions found by a pattern keep their label.
        """
        n, labels = len(mentions.spans), len(self.same)
        own = self.nodes[mentions.features].sum(axis=1)
        known = mentions.labels >= 0
        own[known] = np.where(np.arange(labels) == mentions.labels[known, None], 0.0, -1e9)  # no number of messages outweighs it
        steps = np.stack([np.arange(n - 1), np.arange(1, n)], axis=1) if n > 1 else np.empty((0, 2), dtype=int)
        ends = np.concatenate([steps, mentions.similar, steps[:, ::-1], mentions.similar[:, ::-1]])
        alike = np.diag(self.same)
        kinds = np.repeat([0, 1, 2, 1], [len(steps), len(mentions.similar)] * 2)
        factors = np.stack([self.chain, alike, self.chain.T])[kinds]
        back = (np.arange(len(ends)) + len(ends) // 2) % max(1, len(ends))  # the same link in the other direction
        sent = np.zeros((len(ends), labels))
        for _ in range(rounds):
            total = own.copy()
            np.add.at(total, ends[:, 1], sent)
            told = total[ends[:, 0]] - sent[back]
            fresh = _log_sum(told[:, :, None] + factors, axis=1)
            fresh -= _log_sum(fresh, axis=1)[:, None]
            change, sent = np.abs(fresh - sent).max(initial=0), (sent + fresh) / 2
            if change < 1e-3:
                break
        total = own.copy()
        np.add.at(total, ends[:, 1], sent)
        return np.exp(total - _log_sum(total, axis=1)[:, None])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True, initial=-1e300)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis=axis)


def learn(docs: DataFrame, documents: int = 5000, mentions: int = 200_000) -> SkipChainModel:
    """Learn the potentials from what the patterns find in ``docs`` (text).

    About ``documents`` texts with a digit or an @, and of their mentions about
    ``mentions``, chosen by hashes, teach the model: each mention's label given those of its
    neighbours. A mention that no pattern fits counts as no personal data, unless a similar one fits: what
    it is remains open, and it teaches nothing, neither by itself nor as a similar mention of others.
    """
    shared_dir(docs.sparkSession)
    texts = docs.filter(F.col("text").rlike("[0-9@]")).select("text", F.pmod(F.xxhash64("text"), F.lit(1 << 30)).alias("_hash"))
    count = texts.count()
    chosen = texts.filter(F.col("_hash") < min(1.0, documents / max(1, count)) * (1 << 30))
    rows = chosen.select("text").mapInPandas(_examples, "label int, features array<int>, previous int, next int, similar array<int>").checkpoint()
    return fit(rows.sample(min(1.0, mentions / max(1, rows.count())), seed=1).toPandas())


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = []
        for text in rows["text"]:
            found = Mentions.of(text, pattern_spans(text))
            labels = np.where(found.labels < 0, OTHER, found.labels)
            similar = np.zeros((len(labels), len(KINDS) + 1), dtype=int)
            ends = np.concatenate([found.similar, found.similar[:, ::-1]])
            np.add.at(similar, (ends[:, 0], labels[ends[:, 1]]), 1)
            open_ = (labels == OTHER) & (similar[:, :OTHER].sum(axis=1) > 0)
            unsure = ends[open_[ends[:, 1]]]
            np.add.at(similar, (unsure[:, 0], OTHER), -1)
            around = np.concatenate([[-1], labels, [-1]])
            out += [(labels[i], found.features[i], around[i], around[i + 2], similar[i]) for i in np.flatnonzero(~open_)]
        yield pd.DataFrame(out, columns=["label", "features", "previous", "next", "similar"])


def fit(sample: pd.DataFrame, steps: int = 400, rate: float = 0.3, decay: float = 1e-5) -> SkipChainModel:
    """Maximise the pseudo-likelihood of the sample's labels by gradient ascent; without a sample all mentions are no personal data."""
    labels = len(KINDS) + 1
    nodes, chain, same = np.zeros((64 + 2 * HASHED, labels)), np.zeros((labels, labels)), np.zeros(labels)
    if not len(sample):
        nodes[:, OTHER] = 1.0
        return SkipChainModel(nodes, chain, same)
    truth = np.eye(labels)[sample["label"]]
    features, similar = np.stack(sample["features"]), np.stack(sample["similar"])
    ahead, behind = sample["previous"].to_numpy(), sample["next"].to_numpy()
    follows, leads = ahead >= 0, behind >= 0
    seen = [0.0, 0.0, 0.0]  # squares of past slopes: each weight has its own pace
    for _ in range(steps):
        score = nodes[features].sum(axis=1) + similar * same
        score[follows] += chain[ahead[follows]]
        score[leads] += chain.T[behind[leads]]
        miss = (truth - np.exp(score - _log_sum(score, axis=1)[:, None])) / len(truth)
        gain, links = np.zeros_like(nodes), np.zeros_like(chain)
        for f in features.T:
            gain += np.stack([np.bincount(f, miss[:, k], len(nodes)) for k in range(labels)], axis=1)
        np.add.at(links, ahead[follows], miss[follows])
        np.add.at(links.T, behind[leads], miss[leads])
        for n, (value, slope) in enumerate([(nodes, gain), (chain, links), (same, (miss * similar).sum(axis=0))]):
            slope -= decay * value
            seen[n] = seen[n] + slope**2
            value += rate * slope / np.sqrt(seen[n] + 1e-12)
    return SkipChainModel(nodes, chain, same)


def find(text: str | None, model: SkipChainModel, sure: float = 0.9) -> list[tuple[str, int, int, bool]]:
    """All spans of a text, by kind and start: those of the patterns, and mentions that the model gives a kind with a belief over ``sure``."""
    text = text or ""
    known = pattern_spans(text)
    spans = [(*span, True) for span in known]
    mentions = Mentions.of(text, known)
    if (mentions.labels < 0).any():
        beliefs = model.beliefs(mentions)
        kinds = beliefs.argmax(axis=1)
        added = (mentions.labels < 0) & (kinds != OTHER) & (beliefs.max(axis=1) > sure)
        spans += [(int(kinds[i]), *mentions.spans[i], False) for i in np.flatnonzero(added)]
    return [(KINDS[k], start, end, by) for k, start, end, by in sorted(spans)]


def personal_data(text: Column | str, model: SkipChainModel, spark) -> Column:
    """The spans of personal data in each whole text: kind, start, end (characters, end exclusive), by_pattern. NULL has none."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "by_pattern")
        return pd.Series([[dict(zip(names, s)) for s in find(t, shared.value)] for t in texts], dtype=object)

    return spans(F.col(text) if isinstance(text, str) else text)
