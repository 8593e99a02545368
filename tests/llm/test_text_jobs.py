"""Text operators against brute-force versions and planted cases, over small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealstar.llm import contamination, licenses, near_duplicates, packing, quality, sharding, toxicity
from dealstar.llm.license_rules import LICENSES

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SYLLABLES = ["ka", "ro", "mi", "tel", "su", "né", "vor", "qua", "lim", "po"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, odd and null texts, and a clashing column."""
    rng = random.Random(4)
    base = [prose(rng, n) for n in (400, 120, 60, 30, 900)]
    passage = prose(rng, 70)
    near = base[0].split()
    near[200] = "changed"
    texts = [*base, base[0], base[1], base[1], " ".join(near), f"{base[2]} {passage}", f"{passage}\n{base[3]}",
             None, "", " \n\t", "one", "one two", "One TWO", "a" * 700, "word " * 300, prose(rng, 6000), "é" * 150, "<|endoftext|> x"]
    return [(i * 3 + 1, t, "kept", 1.0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.mark.parametrize(("percent", "width"), [(85, 3), (80, 5)])
def test_near_duplicate_groups_match_brute_force(docs, rows, empty, percent, width):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(len(words) - width, 0) + 1)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * (len(sets[a] | sets[b])):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.group_near_duplicates(docs, percent, width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_large_group_of_near_copies_is_one(spark):
    rng = random.Random(9)
    words = prose(rng, 200).split()
    copies = [(i, " ".join(w if k != i % 200 else f"x{i}" for k, w in enumerate(words))) for i in range(300)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"), 85, 3)
    assert {r["component_id"] for r in found.collect()} == {0}


def test_estimate_is_close_to_jaccard():
    rng = np.random.default_rng(1)
    a = np.unique(rng.integers(0, 2**64, 4000, dtype=np.uint64))
    b = np.unique(np.concatenate([a[::2], rng.integers(0, 2**64, 1000, dtype=np.uint64)]))
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    estimate = near_duplicates.estimated_jaccard(near_duplicates.registers(a)[None], near_duplicates.registers(b)[None])[0]
    assert abs(estimate - true) < 0.15


def test_contained_items(spark, docs, rows, empty):
    rng = random.Random(11)
    item = prose(rng, 40)
    cut = item.split()
    texts = [(1, f"{prose(rng, 3000)} {item.upper().replace(' ', ', ')}! {prose(rng, 50)}"),
             (2, prose(rng, 20) + " " + " ".join(cut[:34])), (3, " ".join(cut[:20])), (4, None), (5, ""), (5, item), (None, item)]
    found = contamination.find_contained(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, item)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["shared"], r["item_shingles"]) for r in found.collect()) == \
        [(1, 7, 36, 36), (2, 7, 30, 36), (5, 7, 36, 36)]
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert contamination.find_contained(empty, items).count() == 0
    assert contamination.find_contained(docs, items.limit(0)).count() == 0


def test_license_phrases_and_statements(spark, empty):
    phrases = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}
    texts = [(1, "Released Under the MIT\nLicense. CC-BY-NC cc by nc"), (2, None), (3, "..."), (4, "no licence here"),
             (5, "This is licensed under the GNU General Public License, version 3."), (5, "SPDX-License-Identifier: MIT"),
             (None, "under the mit licenses")]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), phrases).collect()
    got = [(r["n_words"], r["n_phrases"], r["first_word"], r["last_word"], r["phrase_labels"], [s["label"] for s in r["statements"]])
           for r in found]
    assert got == [
        (11, 3, 1, 8, ["cc-by-nc", "mit"], ["mit"]), (0, 0, None, None, [], []), (0, 0, None, None, [], []),
        (3, 0, None, None, [], []), (11, 0, None, None, [], ["gpl-3"]), (4, 0, None, None, [], ["mit"]), (4, 0, None, None, [], [])]
    assert licenses.scan_licenses(empty, phrases).count() == 0


def test_licenses_stated_without_the_word_licence(spark):
    texts = {"Released under the GPLv3.": ["gpl-3"], "distributed\nunder the GNU GPL, version 2": ["gpl-2"], "Released under CC0": ["cc0"],
             "Shared for use with MIT": ["mit"], "released under pressure": [], "all rights reserved": []}
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {"all rights": "none"}).collect()
    assert [[s["label"] for s in r["statements"]] for r in found] == list(texts.values())
    assert [r["n_phrases"] for r in found] == [0, 0, 0, 0, 0, 1]


def test_common_license_notices(spark):
    gnu = "redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    cases = [
        (gnu.format("") + ".", "gpl"), (gnu.format("") + "; either version 2 of the License, or (at your option) any later version", "gpl-2"),
        (gnu.format("") + ", either version 3 of the License", "gpl-3"), (gnu.format("Lesser ") + "; either version 2.1 of the License", "lgpl-2.1"),
        (gnu.format("Affero ") + ", version 3.", "agpl-3"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software", "mit"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted", "isc"),
        ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted", "bsd"),
        ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa"), ("http://creativecommons.org/licenses/by/4.0", "cc-by"),
        ("see creativecommons.org/licenses/by-nc-nd/3.0/", "cc-by-nc-nd"), ("creativecommons.org/publicdomain/zero/1.0/", "cc0")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = licenses.scan_licenses(docs, {"all rights": "none"}).collect()
    assert {r["doc_id"]: [s["label"] for s in r["statements"]] for r in found} == {i: [label] for i, (_, label) in enumerate(cases)}


def test_every_license_by_identifier_and_by_name(spark):
    known = {
        "mit": ("MIT", "MIT"), "mit-0": ("MIT-0", "MIT No Attribution"), "apache-1": ("Apache-1.1", "Apache License 1.1"),
        "apache-2": ("Apache-2.0", "Apache License, Version 2.0"), "bsd-2-clause": ("BSD-2-Clause", "Simplified BSD"),
        "bsd-3-clause": ("BSD-3-Clause", "3-clause BSD"), "bsd-4-clause": ("BSD-4-Clause", "original BSD"), "bsd-zero": ("0BSD", "0BSD"),
        "isc": ("ISC", "ISC"), "zlib": ("Zlib", "zlib/libpng"), "gpl": ("GPL-1.0-or-later", "GNU General Public License"),
        "gpl-2": ("GPL-2.0-only", "GPL v2"), "gpl-3": ("GPL-3.0-or-later", "GNU GPL version 3"),
        "lgpl": ("LGPL-2.0-only", "GNU Lesser General Public License"), "lgpl-2.1": ("LGPL-2.1-only", "LGPL 2.1"),
        "lgpl-3": ("LGPL-3.0-only", "Lesser General Public License v3"), "agpl-3": ("AGPL-3.0-only", "GNU Affero General Public License"),
        "gfdl": ("GFDL-1.3-only", "GNU Free Documentation License"), "mpl-1.1": ("MPL-1.1", "Mozilla Public License 1.1"),
        "mpl-2": ("MPL-2.0", "Mozilla Public License, v. 2.0"), "epl-1": ("EPL-1.0", "Eclipse Public License 1.0"),
        "epl-2": ("EPL-2.0", "Eclipse Public License v2.0"), "edl-1": ("EDL-1.0", "Eclipse Distribution License 1.0"),
        "cddl-1": ("CDDL-1.0", "Common Development and Distribution License"), "cpl-1": ("CPL-1.0", "Common Public License 1.0"),
        "artistic-1": ("Artistic-1.0-Perl", "Artistic License 1.0"), "artistic-2": ("Artistic-2.0", "Artistic License 2.0"),
        "boost-1": ("BSL-1.0", "Boost Software License 1.0"), "unlicense": ("Unlicense", "Unlicense"), "wtfpl": ("WTFPL", "WTFPL"),
        "cc0": ("CC0-1.0", "Creative Commons Zero"), "public-domain": ("Public-Domain", "public domain"),
        "cc-by": ("CC-BY-4.0", "Creative Commons Attribution"), "cc-by-sa": ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike"),
        "cc-by-nd": ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives"), "cc-by-nc": ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
        "cc-by-nc-sa": ("CC-BY-NC-SA-4.0", "CC BY-NC-SA"), "cc-by-nc-nd": ("CC-BY-NC-ND-4.0", "CC BY-NC-ND"),
        "odbl-1": ("ODbL-1.0", "Open Database License"), "odc-by-1": ("ODC-By-1.0", "ODC-By"), "ofl-1.1": ("OFL-1.1", "SIL Open Font License 1.1"),
        "ms-pl": ("MS-PL", "Microsoft Public License"), "ms-rl": ("MS-RL", "Microsoft Reciprocal License"),
        "eupl-1.2": ("EUPL-1.2", "European Union Public Licence"), "psf-2": ("PSF-2.0", "Python Software Foundation License"),
        "php-3": ("PHP-3.01", "PHP License 3.01"), "openssl": ("OpenSSL", "OpenSSL"), "postgresql": ("PostgreSQL", "PostgreSQL"),
        "ncsa": ("NCSA", "University of Illinois/NCSA"), "upl-1": ("UPL-1.0", "Universal Permissive License"),
        "busl-1.1": ("BUSL-1.1", "Business Source License 1.1"), "sspl-1": ("SSPL-1.0", "SSPL v1"), "openrail": ("OpenRAIL", "CreativeML OpenRAIL-M")}
    assert set(known) == {label for label, *_ in LICENSES}
    texts = [(label, text) for label, (spdx, name) in known.items() for text in (f"# SPDX-License-Identifier: {spdx}", f"Released under the {name}.")]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id string, text string"), {"all rights": "none"}).collect()
    assert [(t, [s["label"] for s in r["statements"]]) for (_, t), r in zip(texts, found, strict=True)] == [(t, [label]) for label, t in texts]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_packing_is_an_exact_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack_documents(docs, TOKENIZER, window=256, open_windows=4).collect()
    for i, text, *_ in rows:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding <= 0.05 * sum(p["length"] for p in pieces)
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_shards_are_contiguous_and_even(docs, rows, empty):
    placed = sharding.byte_balanced_shards(docs, shards=5, partitions=4).collect()
    sizes = {i: len((t or "").encode()) + 8 for i, t, *_ in rows}
    assert {r["doc_id"]: r["size"] for r in placed} == sizes
    total = [0] * 5
    for shard in range(5):
        own = [r for r in placed if r["shard"] == shard]
        total[shard] = sum(r["size"] for r in own)
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    assert max(abs(t - sum(total) / 5) for t in total) <= max(sizes.values())
    assert sharding.byte_balanced_shards(empty).count() == 0


def test_quality_separates_held_out_junk(spark, empty):
    rng = random.Random(2)
    good = [(i, ". ".join(prose(rng, 12) for _ in range(rng.randint(1, 9))) + ".") for i in range(120)]
    bad = [(1000 + i, " ".join([prose(rng, 1)] * rng.randint(20, 80))) for i in range(60)]
    texts = spark.createDataFrame([*good, *bad, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad] + [(5000, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(texts, labels.where("doc_id % 3 > 0")).collect()}
    held = [(i < 1000) == (scores[i] >= 0.7) for i, _ in good + bad if i % 3 == 0]
    assert sum(held) >= 0.95 * len(held) and 0 <= scores[5000] == scores[5001] <= 1
    assert {r["score"] for r in quality.score_quality(texts, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(empty, labels).count() == 0


def test_quality_cut_covers_all_labels(spark):
    rng = random.Random(12)
    texts = [(i, prose(rng, rng.randint(5, 90)) + rng.choice(".!,")) for i in range(300)]
    labels = [(i, int(rng.random() < 0.6)) for i, _ in texts]  # noise, so that scores of both labels mix
    scores = quality.score_quality(spark.createDataFrame(texts, "doc_id long, text string"),
                                   spark.createDataFrame(labels, "doc_id long, quality int"), cut=0.7, max_labelled=40)
    assert scores.where("score < 0.7").count() == sum(1 - good for _, good in labels)


def test_toxicity_catches_misspelled_terms_and_spares_quotes(spark, empty):
    rng = random.Random(3)

    def with_terms(*terms: str) -> str:
        words = prose(rng, 60).split()
        for term in terms:
            words.insert(rng.randrange(len(words)), term)
        return " ".join(words)

    terms = ["blockhead", "nitwit", "dunderhead"]  # mild stand-ins for abuse
    texts = [(i, with_terms(*rng.choices(terms, k=3)) if i % 4 == 0 else with_terms()) for i in range(240)]
    odd = [(900, with_terms("blockhaed", "dunderhaed", "nitwi", "blokhead", "dunderhead")), (901, None), (902, ""),
           (903, f'{with_terms()} he called it "dunderhead" {with_terms()}')]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels.where("doc_id % 5 > 0")).collect()}
    assert all((i % 4 == 0) == (scores[i] >= 0.5) for i, _ in texts)
    assert scores[900] >= 0.5 > max(scores[901], scores[902], scores[903])
    assert toxicity.score_toxicity(empty, labels).count() == 0


@pytest.mark.parametrize(("text", "quoted"), [
    ('"hello there," he nodded. nitwit! "goodbye."', False), ('he nodded: "well, nitwit!" and left', True), ("in other word, nitwit", False),
    ("the word nitwit", True), ("„du nitwit“", True), ("«a» nitwit «b»", False), ('"one\nnitwit"', False), ("they wrote nitwit", True)])
def test_only_quoted_terms_count_as_quoted(text, quoted):
    """Made-up sentences with a mild stand-in for abuse."""
    _, meant, _, cited = toxicity.Matcher(toxicity.Lexicon({"nitwit": 1.0}), 60).features(text)
    assert (cited > 0, meant > 0) == (quoted, not quoted)


def test_automaton_accepts_exactly_one_edit():
    lexicon = toxicity.Lexicon({"nitwit": 1.0, "blockhead": 2.0, "oaf": 1.0})
    letters = "abinotw"
    edits = {"nitwit"[:i] + c + "nitwit"[j:] for i in range(7) for j in (i, i + 1) for c in ["", *letters] if j <= 6}
    assert all(lexicon.match(w) for w in edits)
    assert lexicon.match("oaf") == ("oaf", 0) and lexicon.match("oak") is None
    assert lexicon.match("nittwitt") is None and lexicon.match("") is None


def test_shingles_of_sliced_arrow_columns():
    column = pa.array(["a b c", None, "d e f g", ""])
    whole = [s.tolist() for s in near_duplicates.shingle_sets(column, 3)]
    assert [len(s) for s in whole] == [1, 0, 2, 0]
    assert [s.tolist() for s in near_duplicates.shingle_sets(column.slice(2), 3)] == whole[2:]
