"""Toxic documents by a learned lexicon that also catches misspelled terms.

Words that labelled toxic documents use in many different places, and others
hardly ever, form the lexicon. It is held as a trie; a text's words are
matched by walking the trie with a Levenshtein automaton for each word. What
surrounds a match decides whether it is quoted or meant. A logistic regression
on the weighed matches gives the score.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.llm.labelled import labelled_texts
from dealstar.llm.logistic import fit_logistic, sigmoid

WORD = re.compile(r"\w+")
#: Quotations within a line, each from its opening to the next closing mark.
QUOTATION = re.compile(r'"[^"\n]*"|“[^“”\n]*”|«[^«»\n]*»|„[^„“”\n]*[“”]|‘[^‘’\n]*’')
#: Verbs, and nouns after an article, that report what someone else said, in English, French, German and Spanish.
REPORTING = re.compile(
    r"\b(said|says|wrote|called|quoted?|quoting|dit|écrit|appelé|sagte|schrieb|nannte|dijo|escribió|llamó)\b|"
    r"\b(the |an? |this |that |le |un |ce |l\W|une |cette |das |ein |der |den |die |eine |la |una |el |este )"
    r"(word|term|slur|insult|mot|terme|insulte|wort|begriff|beleidigung|palabra|término|insulto)\b")


def stem(word: str) -> str:
    """What inflections of a word share: its first five letters, marked as a beginning."""
    return f"{word[:5]}*" if len(word) > 5 else word


class Lexicon:
    """Weighted terms in a trie, searched within an edit distance."""

    def __init__(self, terms: dict[str, float], fuzzy_from: int = 5, harmless: frozenset[str] = frozenset()):
        """``harmless``: words that look like a misspelled term but are none."""
        self.terms, self.fuzzy_from, self.harmless = terms, fuzzy_from, harmless
        self.trie: dict = {}
        self.heads, self.tails = defaultdict(set), defaultdict(set)
        for term in terms:
            if term.endswith("*"):
                continue
            node = self.trie
            for c in term:
                node = node.setdefault(c, {})
            node[""] = term
            if len(term) >= fuzzy_from:
                half = len(term) // 2
                self.heads[half].add(term[:half])
                self.tails[len(term) - half].add(term[half:])

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term within one edit of ``word``, and the distance; else None.

        A term may also be the beginning of a word, marked by ``*``.
        Terms shorter than ``fuzzy_from`` match exactly only. One edit leaves
        the first or the second half of a term as it is, so words that hold
        neither are settled without a walk.
        """
        if word in self.terms:
            return word, 0
        if stem(word) in self.terms:
            return stem(word), 0
        if word in self.harmless or not (any(word[:n] in heads for n, heads in self.heads.items())
                        or any(word[-n:] in tails for n, tails in self.tails.items())):
            return None
        found = [t for t in self._walk(word, 1) if len(t) >= self.fuzzy_from]
        return (max(found, key=lambda t: (self.terms[t], t)), 1) if found else None

    def _walk(self, word: str, most: int) -> Iterator[str]:
        """Terms that the Levenshtein automaton of ``word`` accepts.

        A state is (characters of the word read, edits so far); the walk
        follows only branches of the trie that keep a state alive.
        """
        n = len(word)

        def closed(states: set) -> set:  # leaving out characters of the word
            return states | {(i + k, e + k) for i, e in states for k in range(1, most - e + 1) if i + k <= n}

        todo = [(self.trie, closed({(0, 0)}))]
        while todo:
            node, states = todo.pop()
            for c, below in node.items():
                if c == "":
                    if any(i == n for i, _ in states):
                        yield below
                    continue
                after = {(i + 1, e) for i, e in states if i < n and word[i] == c}
                after |= {s for i, e in states if e < most for s in ((i, e + 1), (i + 1, e + 1)) if s[0] <= n}
                if after:
                    todo.append((below, closed(after)))


def is_quoted(text: str, start: int, window: int, quotations: list[tuple[int, int]]) -> bool:
    """Whether a match is someone else's: it stands in a quotation, or a reporting word comes shortly before."""
    at = bisect_right(quotations, (start, len(text)))
    return (at > 0 and start < quotations[at - 1][1]) or bool(REPORTING.search(text[max(0, start - window):start]))


class Matcher:
    """Sums up a text's lexicon matches; remembers the words it has settled."""

    MISSPELLED = 0.7  # weight of a misspelled term against the term itself

    def __init__(self, lexicon: Lexicon, window: int, remembered: int = 500_000):
        self.lexicon, self.window, self.remembered = lexicon, window, remembered
        self.clean: set[str] = set()
        self.known: dict[str, tuple[str, int]] = {}

    def features(self, text: str) -> list[float]:
        """A constant, weight of the terms meant, number of different ones, and weight of the quoted ones."""
        text = text.lower()
        hits = self.hits(text)
        meant, quoted, terms = 0.0, 0.0, set()
        if hits:
            quotations = [m.span() for m in QUOTATION.finditer(text)]
            for m in WORD.finditer(text):
                if m.group() in hits:
                    term, distance = self.known[m.group()]
                    weight = self.lexicon.terms[term] * (self.MISSPELLED if distance else 1.0)
                    if is_quoted(text, m.start(), self.window, quotations):
                        quoted += weight
                    else:
                        meant += weight
                        terms.add(term)
        return [1.0, np.log1p(meant), np.log1p(len(terms)), np.log1p(quoted)]

    def hits(self, text: str) -> set[str]:
        """The lower-cased text's words that match a term."""
        hits = set()
        words = set(WORD.findall(text))
        for word in words - self.clean:
            match = self.known.get(word) or self.lexicon.match(word)
            if match:
                self.known[word] = match
                hits.add(word)
            else:
                self.clean.add(word)
        if len(self.clean) > self.remembered:
            self.clean = set()
        return hits


def learn_lexicon(sample: DataFrame, least_places: int = 6, least_weight: float = 3.0) -> Lexicon:
    """Terms, whole words or beginnings, with weights from ``text`` and ``label``.

    A term follows at least ``least_places`` different words in toxic texts;
    copies of one text count once that way. Its weight is the logarithm of how
    much more often toxic documents hold it. Words of clean texts that are one
    edit away from a term are harmless. Both sets are bounded by the sample.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, toxic, places = Counter(), Counter(), set()
            for text, label in zip(batch.column("text"), batch.column("label"), strict=True):
                found = WORD.findall(text.as_py().lower())
                distinct = set(found)
                distinct |= {stem(w) for w in distinct}
                if label.as_py():
                    toxic.update(distinct)
                    places.update(zip(["", *found], found, strict=False))
                    places.update(zip(["", *found], map(stem, found), strict=False))
                else:
                    clean.update(distinct)
            rows = [(w, "", n, 0) for w, n in clean.items()] + [(w, "", 0, n) for w, n in toxic.items()]
            rows += [(w, before or "^", 0, 0) for before, w in places]
            for at in range(0, len(rows), 50_000):
                columns = zip(*rows[at:at + 50_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "before", "clean", "toxic"])

    found = sample.select("text", "label").mapInArrow(words, "word string, before string, clean long, toxic long")
    counts = found.groupBy("word", "before").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                             F.count_if(F.col("before") != "").alias("places"))
    totals = sample.groupBy("label").count().collect()
    total = {r["label"]: r["count"] for r in totals}
    weight = F.log((F.col("toxic") + 0.5) / (total.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (total.get(0, 0) + 1))
    terms = counts.withColumn("weight", weight).where((F.col("places") >= least_places) & (F.col("weight") >= least_weight))
    lexicon = Lexicon({r["word"]: r["weight"] for r in terms.select("word", "weight").collect()})

    def lookalikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon, 0)
        for batch in batches:
            for text in batch.column("text"):
                matcher.hits(text.as_py().lower())
        yield pa.RecordBatch.from_arrays([pa.array([w for w, (_, d) in matcher.known.items() if d], pa.string())], ["word"])

    near = sample.where("label = 0").select("text").mapInArrow(lookalikes, "word string").distinct().collect()
    return Lexicon(lexicon.terms, lexicon.fuzzy_from, frozenset(r["word"] for r in near))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000, window: int = 60,
                   ridge: float = 1e-3, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", carried: Sequence[str] = (), score_col: str = "score") -> DataFrame:
    """Score every text's toxicity, 0 to 1, from labels 1 (toxic) and 0.

    Lexicon and weights are learned from at most ``max_labelled`` labelled
    documents. ``window`` is the number of characters before a match
    that are searched for a word that reports someone's speech. Null and empty texts are
    scored as empty. With one label value only, every score is that value;
    without labels it is 0. Repeated and null ids are rows of their own.

    Returns ``id_col``, the ``carried`` columns and ``score_col``.
    """
    sample = labelled_texts(docs, labels, max_labelled, id_col, text_col, label_col).persist()
    try:
        lexicon = learn_lexicon(sample)

        def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(lexicon, window)
            for batch in batches:
                rows = [matcher.features(t.as_py()) for t in batch.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), pa.array(rows, type=pa.list_(pa.float64()))], ["label", "features"])

        known = sample.select("text", "label").mapInArrow(matched, "label int, features array<double>").toPandas()
    finally:
        sample.unpersist()
    y = known["label"].to_numpy()
    one_value = len(set(y)) < 2
    constant = float(y.mean()) if len(y) else 0.0
    weights = None if one_value else fit_logistic(np.array(known["features"].to_list()), y, ridge)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon, window)
        for batch in batches:
            if one_value:
                scores = np.full(batch.num_rows, constant)
            else:
                rows = [matcher.features(t.as_py() or "") for t in batch.column(text_col)]
                scores = sigmoid(np.array(rows).reshape(-1, len(weights)) @ weights)
            columns = [batch.column(c) for c in returned]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores)], [*returned, score_col])

    returned = list(dict.fromkeys([id_col, *carried]))
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in returned)
    return docs.select(*dict.fromkeys([*returned, text_col])).mapInArrow(score, f"{fields}, `{score_col}` double")
