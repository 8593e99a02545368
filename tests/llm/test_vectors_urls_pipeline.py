"""Neighbour search, address verdicts and the whole pipeline, over small made-up rows and the smallest tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dealstar.llm import neighbours, urls
from dealstar.llm.jobs import URL_RULES

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 16)) + 3 * np.repeat(rng.normal(size=(6, 16)), 100, axis=0)
    x[100:140] = x[100]  # copies
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (910, [0.0] * 16), (920, [1.0] * 15 + [None]), (930, [float("nan")] * 16), (940, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r["query_id"], [])) + 1
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 600, 10))
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q, near in found.items():
        scores = unit @ unit[q]
        scores[q] = -2
        assert all(abs(scores[v] - s) < 1e-12 for v, s in near) and len(near) == 5
        best = np.lexsort((np.arange(600), -scores.round(12)))[:5]
        hits += len({v for v, _ in near} & set(best.tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert [v for v, _ in found[120]] == [100, 101, 102, 103, 104]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("n", [5, 10])
def test_small_tables_give_all_neighbours_asked_for(spark, n):
    vectors = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(n).normal(size=(n, 16)))]
    found = neighbours.nearest_neighbours(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.lit(True))
    assert {r["query_id"]: r["count"] for r in found.groupBy("query_id").count().collect()} == dict.fromkeys(range(n), min(n - 1, 5))


def test_address_verdicts(spark):
    pages = [(1, "https://A.Example.ORG/en/12?x=1"), (2, "http://example.org/es/#a"), (3, "https://b.org"), (4, "x://a.com/fr/1"),
             (5, "notexample.org/es/"), (6, None), (7, ""), (8, "http://shop.com/de/://z"), (8, "http://myexample.org/es/1")]
    table = spark.createDataFrame(pages, "page_id long, url string")
    got = [(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(table, URL_RULES).collect()]
    assert [g[:4] for g in got] == [
        (1, "a.example.org", "/en/12", "example.org/en/1"), (2, "example.org", "/es/", "example.org/es/"), (3, "b.org", "", None),
        (4, "a.com", "/fr/1", "com/fr/"), (5, "", "", None), (6, "", "", None), (7, "", "", None),
        (8, "shop.com", "/de/://z", "com/de/"), (8, "myexample.org", "/es/1", "org/")]
    assert [g[4] for g in got if g[3]] == ["block", "block", "allow", "block", "allow"]
    assert urls.judge_urls(table.limit(0), URL_RULES).count() == 0


def test_classifier_learns_from_labelled_addresses(spark):
    rng = np.random.default_rng(8)
    spam, fine = ("cheap-pills", "free-casino"), ("city-library", "weather-news")
    rows = [(f"http://{rng.choice(names)}{i}.net/p/{i}", verdict) for i in range(200) for names, verdict in ((spam, "block"), (fine, "allow"))]
    table = spark.createDataFrame([(i, u, v) for i, (u, v) in enumerate(rows)], "page_id long, url string, verdict string")
    judged = urls.judge_urls(table.select("page_id", "url"), [], table.where("page_id % 4 > 0").select("url", "verdict"))
    held_out = judged.where("page_id % 4 = 0").join(table.select("page_id", F.col("verdict").alias("expected")), "page_id")
    assert held_out.where("verdict = expected").count() >= 0.95 * held_out.count()


def test_pipeline_stages_tell_rows_with_repeated_and_null_ids_apart(spark, tmp_path):
    rng = np.random.default_rng(3)

    def text(words: int) -> str:
        return " ".join(f"w{n}" for n in rng.integers(10**6, size=words))

    copied, other, item, passage = text(90), text(80), text(30), text(60)
    heads = [text(50) for _ in range(3)]
    texts = [(1, copied), (1, copied), (1, other), (None, copied), (2, f"{heads[0]} {passage}"), (None, f"{heads[1]} {passage}"),
             (3, heads[2]), (3, f"{text(40)} {item}"), (None, f"{text(40)} {item}"), (None, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in texts], "doc_id long, text string, n_chars long") \
        .withColumns({name: F.lit(name) for name in ("spans", "span_of", "kept", "n_removed", "_row", "id", "others", "component_id")})
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def left(stage, rows):
        after = corpus_pipeline.saved(stage(spark, rows, str(tmp_path)), "test-stage")
        assert after.columns == docs.columns and after.where("_row <> '_row' or kept <> 'kept' or others <> 'others'").count() == 0
        return after, sorted(((r["doc_id"], (r["text"] or "").strip()) for r in after.collect()), key=str)

    after, got = left(corpus_pipeline.drop_near_duplicates, docs)
    assert got == sorted(((i, t or "") for i, t in [texts[0], *texts[2:3], *texts[4:]]), key=str)
    after, got = left(corpus_pipeline.drop_benchmark_leaks, after)
    clean = [(1, copied), (1, other), (3, heads[2]), (None, "")]
    assert got == sorted([*clean, *texts[4:6]], key=str)
    _, got = left(corpus_pipeline.cut_repeats, after)
    assert got == sorted([*clean, (2, heads[0]), (None, heads[1])], key=str)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_pipeline_stages_keep_columns_and_clean_documents(spark, smoke):
    docs = spark.read.parquet(f"{smoke}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, docs, smoke), "test-stage")
        assert after.schema == docs.schema, name
        assert 0.7 * docs.count() <= after.count() <= docs.count(), name
        docs = after
    packed = corpus_pipeline.pack(spark, docs, smoke)
    assert packed.select("doc_id").distinct().count() == docs.count()
