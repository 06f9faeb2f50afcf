"""Language identification that weighs every way to cut a word into pieces."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.session import shared_dir

UNKNOWN = "und"
VOCABULARY = "piece_bpe_32k.model"
START = "▁"  # marks the start of a word in the vocabulary's pieces
LETTERS = re.compile(r"[^\W\d_]+")


def vocabulary_pieces(path: str | None = None) -> list[str]:
    """The pieces of a SentencePiece model file; by default the one in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


@dataclass
class PieceModel:
    """Piece probabilities per language. ``table`` has a row for each piece, one for unknown characters, and one of zeros."""

    languages: list[str]
    pieces: list[str]
    table: np.ndarray
    finder: ahocorasick.Automaton = field(init=False, repr=False)
    longest: int = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces))
        self.finder = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            self.finder.add_word(piece, i * self.longest + len(piece) - 1)
        self.finder.make_automaton()

    def lattice(self, words: list[str]) -> np.ndarray:
        """ids[w, i, l]: the piece of l + 1 characters that ends after character i of word w, else the row of zeros."""
        none, unknown = len(self.pieces) + 1, len(self.pieces)
        sizes = np.array([len(w) for w in words])
        most = int(sizes.max())
        ids = np.full((len(words), most, min(self.longest, most)), none, dtype=np.int32)
        ids[:, :, 0][np.arange(most) < sizes[:, None]] = unknown
        found = np.fromiter(self.finder.iter("\n".join(words)), dtype=[("end", np.int64), ("piece", np.int64)])
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        word = np.searchsorted(starts, found["end"], side="right") - 1
        ids[word, found["end"] - starts[word], found["piece"] % self.longest] = found["piece"] // self.longest
        return ids

    def log_likelihoods(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, summed over all its segmentations (forward algorithm)."""
        out = np.empty((len(words), len(self.languages)))
        by_length = sorted(range(len(words)), key=lambda w: len(words[w]))
        while by_length:
            most = len(words[by_length[-1]])
            chunk, by_length = by_length[-max(1, 20_000 // most) :], by_length[: -max(1, 20_000 // most)]
            ids = self.lattice([words[w] for w in chunk])
            ends = np.array([len(words[w]) for w in chunk])
            recent = np.zeros((ids.shape[2], len(chunk), len(self.languages)))  # recent[l]: probability of all before the last l + 1 characters
            recent[0], scale = 1.0, np.zeros((len(chunk), 1))
            for i in range(ids.shape[1]):
                here = np.einsum("lwk,wlk->wk", recent, self.table[ids[:, i]])
                done = ends == i + 1
                if done.any():
                    out[np.array(chunk)[done]] = np.log(here[done]) + scale[done]
                recent = np.concatenate([here[None], recent[:-1]])
                if i % 16 == 15:  # keeps long words within the range of floats
                    top = np.maximum(recent.max(axis=(0, 2)), 1e-300)[:, None]
                    recent /= top
                    scale = scale + np.log(top)
        return out

    def expected_counts(self, words: list[str], language: int, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, over all segmentations (forward and backward)."""
        ids = self.lattice(words)
        p = self.table[:, language][ids]
        n, most, reach = ids.shape
        ends = np.array([len(w) for w in words])
        forward, backward = np.zeros((n, most + 1)), np.zeros((n, most + 1))
        forward[:, 0], backward[np.arange(n), ends] = 1.0, 1.0
        for i in range(most):
            for size in range(min(reach, i + 1)):
                forward[:, i + 1] += forward[:, i - size] * p[:, i, size]
        for i in reversed(range(most)):
            for size in range(min(reach, i + 1)):
                backward[:, i - size] += backward[:, i + 1] * p[:, i, size]
        counts = np.zeros(len(self.table))
        share = times / forward[np.arange(n), ends]
        for i in range(most):
            for size in range(min(reach, i + 1)):
                np.add.at(counts, ids[:, i, size], forward[:, i - size] * p[:, i, size] * backward[:, i + 1] * share)
        return counts


def words_of(text: str | None) -> list[str]:
    words = LETTERS.findall((text or "").lower())
    return words if any(c.isalpha() for w in words for c in w) else []


def learn(labelled: DataFrame, vocabulary: str | None = None, per_language: int = 2000, rounds: int = 3) -> PieceModel:
    """Learn piece probabilities from ``labelled`` (text, lang); rows with a NULL are passed over.

    The vocabulary stays as it is. About ``per_language`` different texts of each
    language teach the model, chosen by a hash of the text. Expectation and
    maximisation alternate ``rounds`` times, from equal probabilities: Spark counts the
    sample's words once and sums the expected pieces of all words each time. Only
    one number per piece and language comes to the driver. Words of over 40
    letters teach nothing. Without labelled texts the model knows no language.
    """
    spark = labelled.sparkSession
    shared_dir(spark)
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("_hash"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("_hash").alias("n")).collect()}
    languages, pieces = sorted(sizes), vocabulary_pieces(vocabulary)
    model = PieceModel(languages, pieces, np.full((len(pieces) + 2, len(languages)), 1 / (len(pieces) + 1)))
    model.table[-1] = 0
    if not languages:
        return model
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / max(1, sizes[k]))]), F.col("lang"))
    sample = rows.filter(F.pmod("_hash", F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["lang", "_hash"])
    words = (
        sample.select("lang", "text")
        .mapInPandas(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)
        expected = words.mapInPandas(lambda rows: _count_pieces(rows, shared.value), "language int, piece int, n double")
        counts = np.full_like(model.table, 0.01)
        for r in expected.groupBy("language", "piece").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[r["piece"], r["language"]] += r["n"]
        counts[-1] = 0
        model = PieceModel(languages, pieces, counts / counts.sum(axis=0))
    return model


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for lang, texts in rows.groupby("lang")["text"]:
            counts = Counter(w for t in texts for w in words_of(t) if len(w) <= 40)
            yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})


def _count_pieces(batches: Iterator[pd.DataFrame], model: PieceModel) -> Iterator[pd.DataFrame]:
    total = np.zeros_like(model.table)
    for rows in batches:
        rows = rows.assign(size=rows["word"].str.len())
        for (lang, _), same in rows.groupby(["lang", "size"]):
            k = model.languages.index(lang)
            for at in range(0, len(same), 2000):
                part = same.iloc[at : at + 2000]
                total[:, k] += model.expected_counts([START + w for w in part["word"]], k, part["n"].to_numpy())
    piece, language = np.nonzero(total)
    yield pd.DataFrame({"language": language.astype("int32"), "piece": piece.astype("int32"), "n": total[piece, language]})


def identify(docs_text: Column | str, model: PieceModel, spark) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    The score is the language's probability given the text, all languages being
    equally likely beforehand; ties go to the language first in order. NULL,
    texts without a letter, and all texts when no language was learned give
    ``und`` and 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(shared.value)
        for texts in batches:
            yield pd.DataFrame([scorer.guess(t) for t in scorer.ready(texts)], columns=["lang", "score"])

    return of(F.col(docs_text) if isinstance(docs_text, str) else docs_text)


class TextScorer:
    """Scores texts, keeping the log likelihoods of up to ``keep`` words that it has met."""

    def __init__(self, model: PieceModel, keep: int = 200_000):
        self.model, self.keep = model, keep
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)))

    def ready(self, texts: pd.Series) -> Iterator[list[str]]:
        """The words of each text, once the scores of them all are known."""
        group, new = [], {}
        for text in texts:
            words = words_of(text)
            group.append(words)
            new.update(dict.fromkeys(w for w in words if w not in self.known))
            if len(new) > 50_000:
                yield from self._flush(group, new)
                group, new = [], {}
        yield from self._flush(group, new)

    def _flush(self, group: list[list[str]], new: dict[str, None]) -> Iterator[list[str]]:
        if new and self.model.languages:
            fresh = list(new)
            self.known.update(zip(fresh, range(len(self.scores), len(self.scores) + len(fresh))))
            self.scores = np.concatenate([self.scores, self.model.log_likelihoods([START + w for w in fresh])])
        yield from group
        if len(self.known) > self.keep:
            self.known, self.scores = {}, self.scores[:0]

    def guess(self, words: list[str]) -> tuple[str, float]:
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        total = self.scores[[self.known[w] for w in words]].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())
