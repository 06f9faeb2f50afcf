"""Languages, benchmark passages, fingerprints, URL filters and personal data on small made-up texts."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardstat.llm import decontamination, fingerprints, language, personal_data, url_rules

# Languages

ENGLISH = "the river was high after days of rain and people watched the water from their windows while children played in the street".split()
GERMAN = "der fluss stand nach tagen voller regen hoch und die leute sahen das wasser aus ihren fenstern während kinder auf der straße spielten".split()


def test_languages_are_told_apart_and_texts_without_letters_are_unknown(spark):
    rng = random.Random(3)
    rows = [(" ".join(rng.choices(words, k=12)), lang) for words, lang in ((ENGLISH, "en"), (GERMAN, "de")) for _ in range(40)]
    rows += [(None, "en"), ("text without a label", None)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"), rounds=2)
    assert model.languages == ["de", "en"]
    texts = ["The children watched the river!", "Kinder sahen den Regen.", "x" * 30_000, None, "", "42 + 1 = 43", "___ ..."]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = [r["g"] for r in df.select("n", language.identify("text", model, spark).alias("g")).orderBy("n").collect()]
    assert [g["lang"] for g in got[:2]] == ["en", "de"] and got[2]["lang"] in ("en", "de")
    assert all(g["lang"] == language.UNKNOWN and g["score"] == 0 for g in got[3:])
    assert all(0.5 <= g["score"] <= 1 for g in got[:3])


def test_without_labels_no_language_is_known(spark):
    model = language.learn(spark.createDataFrame([], "text string, lang string"))
    df = spark.createDataFrame([("some text",)], "text string").select(language.identify("text", model, spark).alias("g"))
    assert df.first()["g"]["lang"] == language.UNKNOWN


def test_a_word_has_the_probability_of_all_its_segmentations():
    rng = np.random.default_rng(7)
    pieces = ["a", "b", "ab", "ba", "aba", "bb"]
    table = np.vstack([rng.random((7, 2)) / 8, np.zeros(2)])
    model = language.PieceModel(["x", "y"], pieces, table)

    def total(word: str, k: int) -> float:
        if not word:
            return 1.0
        known = sum(table[i, k] * total(word[len(p) :], k) for i, p in enumerate(pieces) if word.startswith(p))
        return known + (table[6, k] * total(word[1:], k) if word[0] not in pieces else 0)

    words = ["abab", "b", "abcba", "bbbbaab", "c"]
    got = np.exp(model.log_likelihoods(words))
    assert got == pytest.approx(np.array([[total(w, k) for k in (0, 1)] for w in words]))
    counts = model.expected_counts(["abab"], 0, np.array([2.0]))
    assert sum(n * len(p) for n, p in zip(counts, pieces)) == pytest.approx(8)


# Benchmark passages


def plain_hits(text: str | None, items: list[tuple], window: int = 10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, its in items:
        w = words(its)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i : i + window]
            for j in range(len(own) - len(part) + 1):
                if own[j : j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("part_bytes", [32 << 20, 150])
def test_benchmark_hits_equal_a_search_for_every_window(spark, part_bytes):
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choices(["Über", "to", "be,", "or", "x1", "é", "not-to"], k=n))
    items = [(i, say(rng.choice([3, 12, 20]))) for i in range(12)] + [(12, None), (13, ""), (14, "...")]
    texts = [None, "", "!?"] + [f"{say(40)} {rng.choice(items)[1]}\n{say(10)}" if i % 3 else say(60) for i in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts[:4])], "doc_id long, text string, spans string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_hits(docs, benchmark, part_bytes=part_bytes).collect()
    assert len(got) == len(texts) + 4
    for r in got:
        text = (texts + texts[:4])[r["doc_id"]]
        assert (r["n_words"], r["n_hit"], r["items"]) == plain_hits(text, items)
        for s in r["spans"]:
            assert len(decontamination.words_of(text[s["start"] : s["end"]])) == s["last"] - s["first"]
    clean = decontamination.without_benchmark_passages(docs, benchmark, part_bytes=part_bytes)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {r["doc_id"] for r in got if not r["n_hit"]}


def test_an_empty_benchmark_hits_nothing(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert decontamination.benchmark_hits(docs, spark.createDataFrame([], "item_id string, text string")).first()["n_hit"] == 0


# Fingerprints


def test_signatures_follow_common_words(spark):
    texts = ["The cat, of a dog ran home", "THE CAT of a dog: ran home!", "no anchors here", None, "", "the the the"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = [r["s"] for r in df.select("n", fingerprints.spot_signatures(F.col("text")).alias("s")).orderBy("n").collect()]
    want = spark.range(1).select(F.hash(F.lit("dog"), F.lit("ran")), F.hash(F.lit("cat"), F.lit("dog"))).first()
    assert got[0] == got[1] == sorted(set(want))
    assert got[3] == got[4] and all(len(s) == 1 for s in got[2:]) and got[2] != got[3]


def test_pairs_of_near_fingerprints_link_what_all_pairs_would(spark):
    rng = random.Random(6)
    say = lambda n: [w for i in range(n) for w in ("the", f"w{rng.randrange(900)}", f"v{rng.randrange(900)}")]
    texts = []
    for _ in range(12):
        base = say(40)
        texts += [" ".join(base), " ".join(base), " ".join(base[:114] + say(2)), " ".join(base[:60] + say(20))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts + [None, ""])], "doc_id long, text string")
    sets = {r[0]: frozenset(r[1]) for r in df.select("doc_id", fingerprints.spot_signatures(F.col("text"))).collect()}
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    first = {s: min(i for i in sets if sets[i] == s) for s in sets.values()}
    ids = sorted(first.values())
    want = {(b, a) for a in ids for b in ids if a < b and alike(a, b) >= 0.8} | {(i, first[s]) for i, s in sets.items() if first[s] != i}
    got = fingerprints.near_duplicates(df).collect()
    assert {(r["doc_id"], r["other_id"]) for r in got} == want and len(want) > 20
    assert all(r["likeness"] == pytest.approx(alike(r["doc_id"], r["other_id"])) for r in got)


def test_the_next_document_is_found_across_gaps_in_the_ids(spark):
    ids = [3, 4, 1500, 1501, 90_000, -7]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(df).collect()}
    down = sorted(ids, reverse=True)
    assert got == {i: f"t{n}" for i, n in zip(down, down[1:] + down[:1])}
    assert fingerprints.with_next(df.limit(0)).count() == 0


# URL filters


def test_the_longest_rule_decides_and_mined_rules_judge_the_rest(spark):
    curated = {
        "https://EN.example.net/en/x": ("allow", "example.net/en/"),
        "http://example.net/de/": ("block", "net/"),
        "http://www.example.com/de/a?b=/fr/": ("block", "example.com/de/"),
        "http://badexample.com/de/": (None, None),
        "http://site.org/fr": (None, None),
        "http://a.org/fr/#x": ("allow", "org/fr/"),
        "no scheme": ("allow", None),
        None: ("allow", None),
    }
    rows = [(u, "x") for u in curated] * 2
    rows += [(f"http://shop{i}.net/casino/{i}", "x") for i in range(60)] + [("http://other.info/casino/5", "x")]
    df = spark.createDataFrame(rows, "url string, host string").withColumn("page_id", F.monotonically_increasing_id())
    got = url_rules.judge(df).collect()
    assert len(got) == len(rows) and len({r["page_id"] for r in got}) == len(rows)
    by_url = {r["url"]: r for r in got}
    for url, (verdict, rule) in curated.items():
        assert by_url[url]["rule"] == rule and by_url[url]["verdict"] == (verdict or by_url[url]["verdict"])
    assert by_url["https://EN.example.net/en/x"]["host"] == "en.example.net" and by_url[None]["host"] == by_url["no scheme"]["path"] == ""
    mined = by_url["http://other.info/casino/5"]
    assert mined["verdict"] == "block" and "path:casino" in mined["mined_rule"]
    assert url_rules.judge(df.limit(0)).count() == 0


def test_a_long_labelled_url_gives_few_rules(spark):
    long = "/".join(f"part{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    urls = [f"http://a.net/{long}", "http://b.com/partaa/x", "http://b.com/y"]
    got = {r["url"]: r for r in url_rules.judge(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert [got[u]["verdict"] for u in urls] == ["block", "block", "allow"] and got[urls[2]]["mined_rule"] is None


def test_mined_rules_are_the_best_of_all_token_combinations(spark):
    rng = random.Random(8)
    pick = lambda: sorted({t for t in "abcdef" if rng.random() < 0.4} | ({"g", "h"} if rng.random() < 0.4 else set()))
    labelled = [(f"l{i}", t, "block" if ("a" in t) ^ (rng.random() < 0.1) else "allow") for i, t in enumerate(pick() for _ in range(80))]
    asked = [(f"u{i}", pick()) for i in range(40)] + [("only g", ["g"]), ("none", []), ("unknown", ["z"])]
    frame = spark.createDataFrame(labelled, "url string, tokens array<string>, verdict string")
    groups = url_rules.token_groups(frame, 0.05)
    assert {r["item"] for r in groups.collect()} == {*"abcdef", "g|h"}
    rules = url_rules.mine_rules(url_rules.with_items(frame, groups), 0.05, 0.8)
    urls = url_rules.with_items(spark.createDataFrame(asked, "url string, tokens array<string>"), groups)
    got = {r["url"]: r["mined"] for r in url_rules.match_rules(urls, rules).collect()}
    for url, tokens in asked:
        best = (0, 0)
        for needed in (set(c) for k in range(1, len(tokens) + 1) for c in combinations(tokens, k)):
            verdicts = Counter(v for _, t, v in labelled if needed <= set(t))
            for n in verdicts.values():
                if n >= 0.05 * len(labelled) and n >= 0.8 * verdicts.total():
                    best = max(best, (n / verdicts.total(), n / len(labelled)))
        assert best == (pytest.approx((got[url]["confidence"], got[url]["support"])) if url in got else (0, 0))


# Personal data

PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", personal_data.passes_luhn),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
]


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(5)
    bits = ["a", "_", "@", ".", "b.c", "+1", "2", "255", "300", " ", "-", "(", ")", "4111 1111 1111 1111", "é", "555-01", "\n", "7.7.7.7"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randrange(1, 25)))
        want = [(k, *m.span()) for k, (p, fits) in enumerate(PATTERNS) for m in re.finditer(p, text) if fits(m[0])]
        assert personal_data.pattern_spans(text) == want, text


@pytest.mark.parametrize("number, right", [("4111 1111 1111 1111", True), ("4111111111111112", False), ("0" * 12, False), ("0" * 19, True), ("0" * 20, False)])
def test_check_digits(number, right):
    assert personal_data.passes_luhn(number) == right


# The people, addresses and numbers below are made up for the test.
def test_a_similar_mention_takes_the_kind_of_one_that_a_pattern_found(spark):
    rng = random.Random(2)

    def card() -> str:
        digits = "".join(rng.choices("0123456789", k=15))
        return next(digits + d for d in "0123456789" if personal_data.passes_luhn(digits + d))

    texts = []
    for _ in range(150):
        numbers = [card()] * 2 + [str(rng.randrange(10**15, 10**16)) for _ in range(2)]
        texts.append("number " + " number ".join(rng.sample(numbers, 4)))
    docs = spark.createDataFrame([(t,) for t in texts + [None, "", "no data"]], "text string")
    model = personal_data.learn(docs)
    known = card()
    wrong = known[:-1] + str((int(known[-1]) + 1) % 10)
    found = personal_data.find(f"number {known} number {wrong}", model)
    assert [(k, by) for k, _, _, by in found] == [("card", True), ("card", False)]
    assert personal_data.find(f"number {wrong} of 1999", model) == [] == personal_data.find(None, model)
    rows = docs.select("text", personal_data.personal_data("text", model, spark).alias("spans")).collect()
    assert len(rows) == len(texts) + 3 and all(r["spans"] == [] for r in rows[-3:])


# The numbers are made up for the test.
@pytest.mark.parametrize("place", [0, 25, 50])
def test_all_repeats_of_a_number_hear_of_the_one_that_a_pattern_found(place):
    nodes = np.zeros((64 + 2 * personal_data.HASHED, 5))
    nodes[:, personal_data.OTHER] = 0.25  # by itself, a number is rather no personal data
    model = personal_data.SkipChainModel(nodes, np.zeros((5, 5)), np.full(5, 4.0))
    numbers = ["743 555 3824"] * 50
    assert personal_data.find(" or ".join(numbers), model) == []
    numbers.insert(place, "+1 743 555 3824")
    found = personal_data.find(" or ".join(numbers), model)
    assert [(k, by) for k, _, _, by in found] == [("phone", n == place) for n in range(51)]


def test_messages_agree_with_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    model = personal_data.SkipChainModel(rng.normal(size=(64 + 2 * personal_data.HASHED, 5)), rng.normal(size=(5, 5)) / 3, rng.random(5))
    mentions = personal_data.Mentions([(i, i + 1) for i in range(3)], np.array([-1, 2, -1]), rng.integers(0, 60, (3, 4)), np.empty((0, 2), dtype=int))
    own = model.nodes[mentions.features].sum(axis=1)
    weight = {(a, 2, c): math.exp(own[0, a] + own[2, c] + model.chain[a, 2] + model.chain[2, c]) for a in range(5) for c in range(5)}
    want = [sum(w for k, w in weight.items() if k[0] == a) / sum(weight.values()) for a in range(5)]
    assert model.beliefs(mentions, rounds=60)[0] == pytest.approx(want, abs=1e-3)


def test_without_examples_nothing_is_added():
    assert personal_data.find("call 743 555 3824", personal_data.fit(pd.DataFrame({"label": []}))) == []
