"""The operators applied to a folder of small made-up tables, with odd rows: every column against a plain version."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
import xxhash
from test_content import PATTERNS

from wardstat.llm import queries

KINDS = ("email", "ip", "card", "phone")
QUESTION = "which river flows through the old town and past the mill before it meets the sea"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder, the documents as {doc_id: (text, source)}, and the benchmark items."""
    rng = random.Random(5)
    words = "the a of river Town mill sea über Ärger 水 and is to house tree Boat 12 x-y".split()
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    # Addresses and numbers are made up for the test.
    personal = "write to jo.doe@mail.example.org, 10.0.0.300 or 10.0.0.3, card 4111 1111 1111 1111, call +49 (30) 1234-5678 é"
    texts = [None, "", " \t\n", "12 34", "one", personal, "水 " + personal + " " + personal, QUESTION.upper(), f"{prose(30)}, {QUESTION[10:70]}! {prose(9)}", "short item", prose(3000)]
    texts += [prose(rng.randint(1, 80)) for _ in range(40)]
    texts += [texts[20], texts[20].replace(" ", "  "), texts[10], texts[10] + " end"]
    rng.shuffle(texts)
    rows = {7 * i + 1: (t, rng.choice(["web", "web", "web", "books", "Ünder", None])) for i, t in enumerate(texts)}
    items = [("q1", QUESTION), ("q2", "Short item"), ("q10", QUESTION + " again"), ("q3", None), (None, "one")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", s, 0) for i, (t, s) in rows.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, items


def results(spark, query, corpus):
    rows = query(spark, corpus[0]).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(corpus[1])
    return {r["doc_id"]: r for r in rows}


def test_shards(spark, corpus):
    got, shards = results(spark, queries.document_shards, corpus), defaultdict(list)
    for i, (text, _) in sorted(corpus[1].items()):
        raw = (text or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"], got[i]["law"], got[i]["grown_shard"]) == (len(raw) + 8, zlib.crc32(raw), "bytes", None)
        shards[got[i]["shard"]].append(got[i]["slot"])
    assert list(shards) == sorted(shards) and set(shards) <= set(range(24))
    assert all(slots == list(range(len(slots))) for slots in shards.values())


def test_benchmark_windows(spark, corpus):
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    got = results(spark, queries.benchmark_contamination, corpus)
    for i, (text, _) in corpus[1].items():
        words, hit, items = re.findall(word, lower(text)), set(), set()
        for item, question in corpus[2]:
            asked = re.findall(word, lower(question))
            for window in (asked[k : k + 10] for k in range(max(1, len(asked) - 9)) if asked):
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        items |= {item} - {None}
        r = got[i]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert 3 <= sum(r["contaminated"] for r in got.values()) < 20


def test_personal_data(spark, corpus):
    got = results(spark, queries.personal_data_spans, corpus)
    for i, (text, _) in corpus[1].items():
        spans = [(kind, *m.span()) for kind, (pattern, right) in zip(KINDS, PATTERNS) for m in re.finditer(pattern, text or "") if right(m[0])]
        assert [got[i][f"n_{kind}"] for kind in KINDS] == [sum(s[0] == kind for s in spans) for kind in KINDS]
        as_text = [":".join(map(str, s)) for s in spans]
        assert got[i]["base_sha256"] == sha(",".join(as_text)) and set(as_text) <= set(got[i]["spans"].split(","))
    assert any(r["n_card"] == 2 for r in got.values())


def test_edited_fingerprints(spark, corpus):
    got, ids = results(spark, queries.edited_fingerprints, corpus), sorted(corpus[1], reverse=True)
    prints = {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, other = (corpus[1][k][0] or "" for k in (i, after))
        half = len(text) // 2
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), sha(text[: len(text) - half] + other[:half]))
        assert prints.setdefault(text, got[i]["fingerprint"]) == got[i]["fingerprint"]
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1


def test_source_mix(spark, corpus):
    got, sizes = results(spark, queries.source_mix, corpus), defaultdict(int)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, (text, _) in corpus[1].items()}
    for i, (_, source) in corpus[1].items():
        sizes[source] += size[i]
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, free = {}, set(sizes)
    while True:  # sources that would exceed their limit get it, and the others share the rest
        rest = sum(size.values()) - sum(targets.values())
        share = {s: rest * weight[s] / sum(weight[k] for k in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            break
        targets |= {s: 3 * sizes[s] for s in over}
        free -= over
    targets |= share
    taken = defaultdict(int)
    for i, (_, source) in corpus[1].items():
        assert (got[i]["size"], got[i]["source_size"]) == (size[i], sizes[source]) and got[i]["target"] == pytest.approx(targets[source])
        assert 0 <= got[i]["taken"] <= 3 * size[i]
        taken[source] += got[i]["taken"]
    assert all(taken[s] == pytest.approx(targets[s], rel=0.02, abs=2) for s in sizes)


def test_near_duplicate_groups(spark, corpus):
    got, prints = results(spark, queries.near_duplicate_groups, corpus), {}
    for i, (text, _) in corpus[1].items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3)) if words]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    smallest = {i: i for i in prints}
    for _ in prints:
        smallest = {i: min(smallest[k] for k in prints if (prints[i] ^ prints[k]).bit_count() <= 4) for i in prints}
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{prints[i]:016x}", smallest[i]) for i in prints}


def test_exact_copies(spark, corpus):
    got, groups = results(spark, queries.exact_copies, corpus), defaultdict(list)
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, (text, _) in sorted(corpus[1].items())}
    for i, text in plain.items():
        groups[text].append(i)
    for i, text in plain.items():
        same = groups[text]
        assert tuple(got[i][c] for c in ("keep_id", "group_size", "kept", "text_sha256")) == (same[0], len(same), i == same[0], sha(text))
