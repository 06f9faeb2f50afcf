"""The corpus pipeline on a small made-up corpus."""

import os
import random

import corpus_pipeline

from wardstat.llm.decontamination import words_of

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    say = lambda n: " ".join(rng.choices("the river was high after days of rain and people watched water from windows while children played outside".split(), k=n))
    leak = say(15)
    texts = [say(60) for _ in range(80)]
    texts += [texts[0]] * 6 + [f"{say(30)} {leak} {say(30)}", None, "", "1234", texts[3]]
    rows = [(i, t, "en", "web", len(t or ""), "x") for i, t in enumerate(texts)] + [(5, texts[5], "en", None, 1, "x")]
    folder = str(tmp_path)
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "shard"]
    got = out.collect()
    kept = {r["doc_id"] for r in got}
    assert kept == set(range(80)), "copies, the leaked passage and texts without letters go; clean documents stay"
    assert {r["shard"] for r in got} == set(range(24))
    assert all(texts[r["doc_id"]].startswith(r["text"]) and r["n_chars"] == len(r["text"]) for r in got)
    assert abs(sum(len(words_of(r["text"])) for r in got) - 80 * 60) <= 3


def test_an_empty_corpus_gives_no_shards(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, folder).count() == 0
