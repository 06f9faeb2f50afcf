"""A small summary of a large set of keys, to leave out rows before a shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 21  # 64 marks each: 16 MB, however many keys there are
SLICE = 1 << 12


def marks_of(keys: DataFrame) -> np.ndarray:
    """Set one mark for each key, a hash in the only column of ``keys``.

    Keys may share a mark. So a join must follow, which then gets few rows that
    don't fit; the more keys, the fewer rows the marks can leave out.
    """
    key = F.col(keys.columns[0])
    bit = F.shiftright(key, 21).bitwiseAND(F.lit(63)).cast("int")
    words = keys.groupBy(F.pmod(key, F.lit(WORDS)).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    marks = np.zeros((WORDS // SLICE, SLICE), dtype=np.int64)
    # The driver gets the words as a few hundred byte strings.
    for part in words.groupBy(F.floor(F.col("at") / SLICE).alias("part")).applyInPandas(_packed, "part long, words binary").toLocalIterator():
        marks[part["part"]] = np.frombuffer(part["words"], dtype=np.int64)
    return marks.reshape(-1)


def _packed(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
    words = np.zeros(SLICE, dtype=np.int64)
    words[rows["at"].to_numpy() % SLICE] = rows["bits"]
    return pd.DataFrame({"part": [key[0]], "words": [words.tobytes()]})


def is_marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return (marks[keys % WORDS] >> (keys >> 21 & 63) & 1).astype(bool)
