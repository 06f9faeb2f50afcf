"""Exact copies, word use of sources and repaired conversations, each against a plain version on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F

from wardstat.llm import conversations, digests, divergence

# Exact copies


def test_deliveries_are_compared_with_the_stored_index(spark, tmp_path):
    rng = random.Random(3)
    texts = [rng.choice(["a b", "a  b", "a\t\nb", "A b", " a b", "", None, "é", "hot", "hot", "hot", f"one {i}"]) for i in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)]
    folder = str(tmp_path / "it's an index")
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for part in (df.filter("doc_id < 150"), df.filter("doc_id >= 150"), df.filter("doc_id >= 150")):
        index = digests.DigestIndex(spark, folder, buckets=4)  # opened anew each time
        index.add(digests.text_digests(part))
        index.close()
    index = digests.DigestIndex(spark, folder, buckets=4)
    got = {r["doc_id"]: r for r in index.label(digests.text_digests(df)).collect()}
    plain = [re.sub("[ \t-\r]+", " ", t or "") for t in texts]
    assert len(got) == len(rows) and spark.table(index.table).count() == len(set(plain))
    for i, t in enumerate(plain):
        assert got[i]["digest"] == hashlib.sha256(t.encode()).digest()
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (plain.index(t), plain.count(t), plain.index(t) == i)


def test_repeated_rows_and_rows_without_id_keep_one(spark, tmp_path):
    rows = [(1, "x"), (1, "x"), (None, "x"), (None, "y"), (None, "y"), (2, None), (3, "")]
    texts = digests.text_digests(spark.createDataFrame(rows, "doc_id long, text string"))
    index = digests.DigestIndex(spark, str(tmp_path / "index"), buckets=2)
    index.add(texts)
    kept = Counter(r["doc_id"] for r in index.label(texts).collect() if r["kept"])
    assert kept == {1: 1, None: 1, 2: 1}
    assert index.label(texts.limit(0)).count() == 0


# Word use of sources


def plain_divergence(rows, min_docs, top):
    counts, langs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        langs[lang or ""].update(set(words))
    out = set()
    for lang in langs:
        kept = [w for w, n in langs[lang].items() if n >= min_docs]
        share = lambda c: {w: 1 + 10**9 * (c[w] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for w in kept}
        of = {s: share(c) for (at, s), c in counts.items() if at == lang}
        whole = share(sum((c for (at, _), c in counts.items() if at == lang), Counter()))
        for s in of:
            pairs = sorted(((-sum(abs(of[s][w] - of[o][w]) for w in kept), o.encode(), o) for o in of if o != s))
            terms = sorted((whole[w] - of[s][w], w.encode(), w) for w in kept if counts[lang, s][w] and of[s][w] > whole[w])
            for part, found in (("pair", pairs), ("term", terms[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def test_word_use_equals_plain_counts(spark):
    rng = random.Random(8)
    word = lambda: rng.choice("Red green BLUE élan Élan x1y ça-va über don't a b c d e f g".split())
    rows = [(" ".join(word() for _ in range(rng.randrange(12))), rng.choice(["en", "de", "", None]), rng.choice(["web", "news", "é", None, "z"])) for _ in range(500)]
    rows += [("onlyhere " * 9, "en", "rare"), (None, "en", "empty"), ("solo", "xx", "one"), ("", "xx", "two"), ("word " * 30000, "de", "web")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, source string, terms string").repartition(6)
    for least, top in ((3, 4), (30, 50), (1000, 50)):
        got = divergence.source_divergence(df, least, top)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        found = [tuple(r) for r in got.collect()]
        assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, least, top)
    assert divergence.source_divergence(df.limit(0)).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    counts = [0, 7, 8_999_999_999, 9_000_000_000, 10**17]
    rows = spark.createDataFrame([(c, 2 * 10**17 + 3, 11) for c in counts], "count long, total long, n_kept long")
    got = rows.select("count", divergence._share(F.col("count"))).collect()
    assert dict(got) == {c: 1 + 10**9 * (c + 5) // (2 * 10**17 + 3 + 55) for c in counts}


def test_terms_are_summed_over_documents_before_they_leave_a_task():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 40 + ["de"], "source": ["web"] * 41, "text": ["a b a rare"] * 40 + ["b"]})
    found = [row for part in divergence._occurrences(iter([batch, batch]), pa.array(["b", "a"])) for row in part.to_pylist()]
    assert sorted(tuple(row.values()) for row in found) == [("de", "web", 0, 2, 2), ("en", "web", 0, 80, 80), ("en", "web", 1, 160, 80)]


# Conversations


def every_repair(turns):
    """All repairs of a few turns with up to three new ones at each place, as (cost, audit, repaired turns)."""
    seen, faults = set(), []
    for role, text in turns:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("gone" if not last or (role, text) in seen else "cut" if last not in ".!?" else "")
        seen.add((role, text))
    options = []
    for (role, text), fault in zip(turns, faults):
        stay = [] if fault == "gone" else [("K", 0, (role, text)), ("R", 2, ("user", text)), ("R", 2, ("assistant", text))]
        options.append([("D", 3, None)] + [(e, c + (fault == "cut"), t) for e, c, t in stay])
    new = [[("I", 2, (r, "")) for r in roles] for n in range(3) for roles in product(("user", "assistant"), repeat=n)]
    choices = [new]
    for option in options:
        choices += [[[o] for o in option], new]
    for choice in product(*choices):
        steps = [step for part in choice for step in part]
        left = [t for _, _, t in steps if t]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in left)):
            yield sum(c for _, c, _ in steps), "".join(e for e, _, _ in steps), left


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(5)
    texts = ["Made-up answer.", "Cut off", " ", "Really?", None, "Ends late! \n"]  # invented turns
    chats = [[(rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts)) for _ in range(rng.randrange(1, 4))] for _ in range(120)]
    rows = [(c, t, role, text, "x") for c, chat in enumerate(chats) for t, (role, text) in enumerate(chat)] + [(None, 1, "user", "Hi.", "x")]
    found, repaired = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seq string").repartition(3))
    lines = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r["conv_id"], r["place"])):
        lines[r["conv_id"]].append((r["role"], r["text"]))
    got = {r["conv_id"]: r for r in found.collect()}
    assert set(got) == set(range(len(chats)))
    for c, chat in enumerate(chats):
        cost, audit, left = min(every_repair([(r or "", t or "") for r, t in chat]), key=lambda x: x[:2])
        assert (got[c]["cost"], got[c]["audit"], lines[c]) == (cost, audit, left)


def test_long_conversations_gaps_and_faults(spark):
    n = 5000
    long = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(n) if t != 7]
    odd = [(2, None, "system", "Be kind."), (2, 3, "user", "Hi."), (2, 3, "user", "Hi."), (2, 9, "assistant", "So")]  # invented
    found, repaired = conversations.repair_conversations(spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in found.collect()}
    assert got[1]["gaps"] == 1 and got[1]["illegal"] == 1 and got[1]["cost"] == 2 and got[1]["audit"] == "K" * 7 + "I" + "K" * (n - 8)
    assert tuple(got[2])[1:] == (5, 0, 1, 1, 1, 4, "KKDK")
    assert repaired.filter("conv_id = 1").count() == n
    nothing, none = conversations.repair_conversations(found.sparkSession.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nothing.count() == none.count() == 0


def test_rules_do_not_change_a_repair():
    rng = random.Random(2)
    for _ in range(60):
        symbols = "".join(rng.choice("BCBCBCAHFNOKD") for _ in range(rng.randrange(30)))
        rules = ["BC", "CB", chr(256) * 2, "HF"]
        plain = conversations.repaired([symbols], [], conversations.transfers([]))
        assert conversations.repaired([symbols[:9], symbols[9:]], rules, conversations.transfers(rules)) == plain
