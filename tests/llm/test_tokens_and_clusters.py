"""Piece encoding, tokenizer alignment and centroid clustering against the library and brute force, on made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from dealstar.llm import alignment, centroids, pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BPE, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
BITS = ["a", "the", " ", "  ", "\t", "\n", "é", "é", "漢", "\U0001F600", "▁", "<s>", "<|endoftext|>", "<0x41>", "ﬁ", "　", "½",
        "​", "\0", "한", "´", "12", "­"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ["", " ", "▁", "a", " a ", *("".join(rng.choices(BITS, k=rng.randint(1, 30))) for _ in range(400))]


def model(rule: str | None = None, prefix: bool = True, squeeze: bool = False) -> bytes:
    """The stored model, if asked for with the character map of one of the library's rules."""
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    with open(MODEL, "rb") as f:
        spec = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    if rule:
        rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        spec.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.add_dummy_prefix, spec.normalizer_spec.remove_extra_whitespaces = prefix, squeeze
    return spec.SerializeToString()


@pytest.mark.parametrize("options", [(), ("nmt_nfkc", True, True), ("nmt_nfkc", False, True), ("nfkc", True, False)])
@pytest.mark.parametrize("block", [pieces.BLOCK, 20])
def test_ids_places_and_text_equal_the_library(texts, options, block, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(pieces, "BLOCK", block)
    coder, library = pieces.PieceCoder(model(*options)), SentencePieceProcessor(model_proto=model(*options))
    for text in [*texts, "two words " * 30]:
        ids, bounds = coder.encode(text)
        assert ids.tolist() == library.encode(text)
        if block > 20 or not options:
            assert list(zip(bounds[:-1], bounds[1:], strict=True)) == [(p.begin, p.end) for p in library.encode_as_proto(text).pieces]
        assert coder.decode(ids) == library.decode(ids.tolist())


def test_encoding_keeps_odd_rows(spark):
    rows = [(1, "two words", "x"), (1, "two words", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = pieces.encode_texts(docs, MODEL)
    found = sorted((r["doc_id"] or 0, r["decoded"], len(r["bounds"]) - len(r["ids"])) for r in pieces.decode_ids(encoded, MODEL).collect())
    assert found == [(0, "", 1), (1, "two words", 1), (1, "two words", 1), (2, "", 1)]
    assert pieces.decode_ids(pieces.encode_texts(docs.limit(0), MODEL), MODEL).count() == 0


def test_galloping_finds_every_rank():
    rng = np.random.default_rng(1)
    for n, m in [(0, 5), (5, 0), (1, 1), (900, 5000), (5000, 900), (300, 300)]:
        a, b = (np.unique(rng.integers(0, 9000, size)) for size in (n, m))
        for width in (1, 7, 128):
            assert (alignment.gallop(a, b, width) == np.searchsorted(b, a)).all()


def align_slowly(aligner: alignment.Aligner, text: str) -> tuple:
    a, b = aligner.tokens(text)
    a_ends, b_ends = (np.cumsum([len(known[i]) for i in ids], dtype=int).tolist()
                      for known, ids in ((aligner.a_bytes, a), (aligner.b.bytes, b)))
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        m, n = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(f"{','.join(map(str, a[i:m]))}|{','.join(map(str, b[j:n]))}")
        links.append((int(a[m - 1]) << 32) + int(b[n - 1]))
        i, j = m, n
    overlaps = sum(max(s, u) < min(t, v) for s, t in zip([0, *a_ends], a_ends, strict=False) for u, v in zip([0, *b_ends], b_ends, strict=False))
    return len(a), len(b), overlaps, ";".join(groups), links


def test_alignment_matches_brute_force(spark, texts):
    aligner = alignment.Aligner(BPE, MODEL)
    want = [(i, *align_slowly(aligner, t)) for i, t in enumerate(texts)]
    assert not want[2][1] and want[3][1]  # the piece model turns a literal blank into a space
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").repartition(2)
    aligned = alignment.align_texts(docs, BPE, MODEL)
    assert sorted(map(tuple, aligned.collect())) == [(-1, 0, 0, 0, "", []), *want]

    times = Counter(link for row in want for link in row[5])
    best = Counter()
    for link, n in times.items():
        best[link & 0xFFFFFFFF] = max(best[link & 0xFFFFFFFF], n)
    rated = {r["doc_id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in alignment.rate_links(aligned).collect()}
    assert rated == {-1: (0, 0, 0)} | {i: (len(links), sum(times[x] == best[x & 0xFFFFFFFF] for x in links), sum(times[x] for x in links))
                                       for i, *_, links in want}
    assert alignment.rate_links(aligned.limit(0)).count() == 0


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    good = [(i // 2, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 4)).round(2))]
    rows = [*good, (None, [0.0] * 4), (7, None), (8, [0.0] * 3), (9, [math.nan] * 4), (10, [None, 0.0, 0.0, 0.0]), (11, [math.inf] * 4)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, id int").repartition(3)
    found, centres = centroids.cluster_vectors(table, k=3, rounds=4, dimensions=4, scale=10)

    vectors = np.array([[math.floor(10 * x) for x in v] for _, v in rows[:301]])
    first = found.sparkSession.createDataFrame([(i,) for i in range(150)], "i long").selectExpr("i", "sha2('3:' || i, 256) s").orderBy("s").take(2)
    starts = [sorted(vectors[2 * r["i"]:2 * r["i"] + 2].tolist()) for r in first]
    expected = np.array([*starts[0], starts[1][0]])
    for _ in range(5):
        distances = ((vectors[:, None] - expected) ** 2).sum(axis=2)
        cluster, last = distances.argmin(axis=1), expected
        expected = np.array([vectors[cluster == c].sum(axis=0) // max((cluster == c).sum(), 1) if (cluster == c).any() else expected[c]
                             for c in range(3)])
    assert (centres == last).all()
    want = sorted((-1 if r[0] is None else r[0], int(c), int(d)) for r, c, d in zip(rows, cluster, distances.min(axis=1), strict=False))
    assert sorted((-1 if r[0] is None else r[0], r["cluster"], r["distance"]) for r in found.collect()) == want
    assert centroids.cluster_vectors(table.limit(0))[0].count() == 0
