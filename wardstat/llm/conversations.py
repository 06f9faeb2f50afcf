"""Repair the structure of conversations: roles that alternate, without blank, repeated or missing turns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.ordering import with_position

#: A turn is one symbol, from "A" on: four roles (system, user, assistant, any other) for each of these.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = "sua?"
RULE = 256  # the first symbol that stands for two others
BLOCK = 1024  # turns
SPACE = " \t\n\v\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)  # what a repaired conversation ends with so far
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}

Rope = str | tuple  # a letter, or ropes in a row


class Way(NamedTuple):
    """The cheapest way from one state to another."""

    cost: int
    audit: Rope


Transfer = dict[tuple[int, int], Way]


def precedes(a: Rope, b: Rope) -> bool:
    """Whether the text of ``a`` comes before that of ``b``. What both share is skipped, however long it is."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += x[::-1] if isinstance(x, tuple) else [x]
            right += y[::-1] if isinstance(y, tuple) else [y]
        elif x != y:
            return x < y
    return bool(right)


def spelled(rope: Rope) -> str:
    letters, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, tuple):
            left += part[::-1]
        else:
            letters.append(part)
    return "".join(letters)


def cheapest(ways: Iterable[tuple[tuple[int, int], Way]]) -> Transfer:
    """One way for each two states: the one of least cost and, among equals, of the first audit in ASCII order."""
    best: Transfer = {}
    for ends, way in ways:
        old = best.get(ends)
        if old is None or way.cost < old.cost or way.cost == old.cost and precedes(way.audit, old.audit):
            best[ends] = way
    return best


def then(first: Transfer, second: Transfer) -> Transfer:
    """The min-plus product: the ways through ``first`` and then ``second``."""
    return cheapest(
        ((i, j), Way(a.cost + b.cost, (a.audit, b.audit))) for (i, k), a in first.items() for (m, j), b in second.items() if k == m
    )


NOTHING: Transfer = {(s, s): Way(0, ()) for s in range(4)}
INSERT = cheapest([*NOTHING.items(), *(((s, NEXT[s]), Way(2, "I")) for s in range(4))])
INSERTS = then(INSERT, then(INSERT, INSERT))  # three at most: a fourth would come back to where it started


def turn_transfer(symbol: str) -> Transfer:
    """What can be done with one turn, after any turns put in before it."""
    fault, role = divmod(ord(symbol) - ord("A"), 4)
    ways = [((s, s), Way(3, "D")) for s in range(4)]
    if fault in (SOUND, TRUNCATED):
        cost = int(fault == TRUNCATED)
        ways += [((s, NEXT[s]), Way(cost + 2, "R")) for s in range(4)]
        ways += [((s, NEXT[s]), Way(cost, "K")) for s in range(4) if ROLES[role] == NAMES[NEXT[s]][0]]
        ways += [((START, SYSTEM), Way(cost, "K"))] if ROLES[role] == "s" else []
    return then(INSERTS, cheapest(ways))


def compressed(symbols: str, rules: list[str]) -> str:
    for n, pair in enumerate(rules):
        symbols = symbols.replace(pair, chr(RULE + n))
    return symbols


def transfers(rules: list[str]) -> dict[str, Transfer]:
    """The transfer of each symbol, and of each rule from those of the two symbols it stands for."""
    of = {chr(ord("A") + n): turn_transfer(chr(ord("A") + n)) for n in range(16)}
    for n, (a, b) in enumerate(rules):
        of[chr(RULE + n)] = then(of[a], of[b])
    return of


def learn_rules(blocks: DataFrame, rounds: int = 8) -> list[str]:
    """Replace frequent pairs of neighbours by new symbols, again and again (Re-Pair).

    A round counts the pairs in all sequences and takes the most frequent ones
    that can't overlap each other. At most 32 rules come from a round. They only save work: what no
    rule covers stays as it is.
    """
    rules: list[str] = []
    sequences = blocks.groupBy("symbols").count()
    for _ in range(rounds):
        known = list(rules)
        pairs = sequences.mapInPandas(lambda rows: _pairs(rows, known), "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        firsts, seconds = set(), set()
        for pair, _ in pairs.filter("n > 1").orderBy(F.desc("n"), "pair").limit(32).collect():
            if pair[0] not in seconds and pair[1] not in firsts:
                firsts.add(pair[0]), seconds.add(pair[1])
                rules.append(pair)
        if len(rules) == len(known):
            break
    return rules


def _pairs(batches: Iterator[pd.DataFrame], rules: list[str]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [(a + b, n) for s, n in zip(rows["symbols"], rows["count"]) for a, b in pairwise(compressed(s, rules))]
        yield pd.DataFrame(found, columns=["pair", "n"]).groupby("pair", as_index=False).sum()


def repaired(blocks: Iterable[str], rules: list[str], of: dict[str, Transfer]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of the turns in ``blocks``."""
    so_far: Transfer = {(START, START): Way(0, ())}
    for symbols in blocks:
        for symbol in compressed(symbols, rules):
            so_far = then(so_far, of[symbol])
    ends = then(so_far, INSERTS)
    cost, audit = cheapest(((START, START), ends[START, end]) for end in (START, ASSISTANT) if (START, end) in ends)[START, START]
    return cost, spelled(audit)


def by_conversation(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Iterator]]:
    """Each conversation with its rows, which come sorted and may go on in the next batch."""
    return groupby((row for rows in batches for row in rows.itertuples(index=False)), key=lambda row: row.conv_id)


def in_frames(rows: Iterator[tuple], columns: str, size: int = 5000) -> Iterator[pd.DataFrame]:
    names, some = [c.split()[0] for c in columns.split(", ")], []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pd.DataFrame(some, columns=names)
            some = []
    yield pd.DataFrame(some, columns=names)


RESULT = "conv_id long, first long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, system_first boolean"


def _results(batches: Iterator[pd.DataFrame], rules: list[str]) -> Iterator[tuple]:
    of = transfers(rules)
    for conv, rows in by_conversation(batches):
        rows = list(rows)  # a byte for each turn
        codes = [ord(c) - ord("A") for row in rows for c in row.symbols]
        faults = [code // 4 for code in codes]
        illegal = sum(ROLES[a % 4] + ROLES[b % 4] not in ("su", "ua", "au") for a, b in pairwise(codes))
        cost, audit = repaired((row.symbols for row in rows), rules, of)
        opening = len(audit) - len(audit.lstrip("D"))
        system_first = audit[opening : opening + 1] == "K" and ROLES[codes[opening] % 4] == "s"
        yield conv, rows[0].first, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, cost, audit, system_first


EDITS = "conv_id long, place long, edit string, new_role string, seq long"


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """What the audits leave or put in, with the position of the turn it comes from; new turns have a negative one."""
    for conv, rows in by_conversation(batches):
        for row in rows:
            state, at = START, row.first
            for place, edit in enumerate(row.audit):
                if edit != "D":
                    state = SYSTEM if state == START and row.system_first else NEXT[state]
                    yield conv, place, edit, None if edit == "K" else NAMES[state], -1 if edit == "I" else at
                at += edit != "I"


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults and the cheapest edits that leave a sound one: a system turn or none, then user and assistant in turns.

    ``turns`` has conv_id, turn, role and text. Turns go by number, those
    without one first, and repeated numbers by role and text. NULL roles and
    texts are empty; turns without conv_id belong to no conversation and are left out.
    A turn is blank, a duplicate of an earlier one with the same role and text,
    or truncated, if it doesn't end with ``.``, ``!`` or ``?``; its first fault counts.

    To keep a turn (K) costs 0, another role (R) 2, to delete it (D) 3, and to
    insert an empty one (I) 2. Blank turns and duplicates must go; a truncated
    turn that stays adds 1. Of equally cheap repairs, the first audit in ASCII order counts.

    Returns the conversations (conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit; ``gaps`` are missing numbers, ``illegal`` neighbours whose roles don't
    follow each other) and their repaired turns (conv_id, place, edit, role, text).
    """
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = with_position(rows.withColumn("said", F.xxhash64("role", "text")), ["conv_id", "turn", "role", "said"])
    repeats = placed.groupBy("conv_id", "said").agg(F.min("seq").alias("first"), F.count("seq").alias("n")).filter("n > 1")
    repeats = repeats.select(F.col("conv_id").alias("_conv"), F.col("said").alias("_said"), "first")
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    facts = placed.select("conv_id", "turn", "seq", "said", F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    facts = facts.join(repeats, (F.col("conv_id") == F.col("_conv")) & (F.col("said") == F.col("_said")), "left")
    fault = F.when(F.col("last") == "", BLANK).when(F.col("seq") > F.col("first"), DUPLICATE).when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    role = F.when(F.col("initial").isin(*ROLES[:3]), F.instr(F.lit(ROLES), F.col("initial")) - 1).otherwise(3)
    symbol = F.struct("seq", F.char(ord("A") + 4 * fault + role).alias("symbol"))
    blocks = (
        facts.groupBy("conv_id", F.floor(F.col("seq") / BLOCK).alias("block"))
        .agg(F.min("seq").alias("first"), F.array_join(F.sort_array(F.collect_list(symbol))["symbol"], "").alias("symbols"))
        .checkpoint()
    )
    rules = learn_rules(blocks)
    results = (
        blocks.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
        .mapInPandas(lambda rows: in_frames(_results(rows, rules), RESULT), RESULT)
        .checkpoint()
    )
    gaps = placed.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    conversations = gaps.join(results, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = results.select("conv_id", "first", "audit", "system_first").mapInPandas(lambda rows: in_frames(_edits(rows), EDITS), EDITS)
    repaired_turns = edits.join(placed.select("seq", "role", "text"), "seq", "left").select(
        "conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return conversations, repaired_turns
