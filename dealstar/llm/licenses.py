"""Licence statements in texts, found by ordered signature rules.

A cheap look for what every statement holds leaves most texts alone. In the others a
keyword decides which of the signatures are tried. Of overlapping matches the
containing one stays, or else the one of higher priority.

Each row is worked on where it lies, by DataFrame expressions in the JVM:
nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealstar.llm.license_rules import STATED, signatures
from dealstar.llm.urls import LOWER, UPPER

#: Words are runs of digits, ASCII letters and everything beyond ASCII.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _hint(phrases: Iterable[str]) -> str:
    """Regex that finds something in every text with one of ``phrases`` or a licence statement."""
    return "(?i)" + "|".join([STATED, *phrases]).replace(" ", f"{SEPARATOR}+")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def count_words(text: Column) -> Column:
    """Number of words; separators, of which there are fewer, are looked for instead."""
    return F.size(F.array_remove(F.split(F.regexp_replace(text, f"{SEPARATOR}+", " "), " "), "")).cast("long")


def spaced_words(text: Column) -> Column:
    """The words, A-Z lower-cased, with a single space around each."""
    inner = F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), f"{SEPARATOR}+", " "))
    return F.concat(F.lit(" "), inner, F.lit(" "))


def _phrase_places(words: Column, n_words: Column, phrase: str) -> Column:
    """How often and where ``phrase`` stands in :func:`spaced_words`: struct(n, first, last), first and last counted in words."""
    apart = F.replace(words, F.lit(" "), F.lit("  "))  # so that neighbouring phrases don't share a space
    sought = f" {phrase.replace(' ', '  ')} "
    n = (F.octet_length(apart) - F.octet_length(F.replace(apart, F.lit(sought), F.lit("")))) / len(sought)
    before = _spaces(F.substring_index(apart, sought, 1)) / 2
    after = _spaces(F.substring_index(apart, sought, -1)) / 2
    # The text's outer spaces are doubled too: one space more on either side.
    first, last = F.floor(before), n_words - F.floor(after) - len(phrase.split())
    return F.struct(n.cast("long").alias("n"), F.when(n > 0, first.cast("long")).alias("first"),
                    F.when(n > 0, last.cast("long")).alias("last"))


def _signature_matches(words: Column) -> Column:
    """All matches of the signatures whose keyword occurs, as array of struct(start, until, priority, strength, label)."""
    rules = F.array(*[
        F.struct(F.lit(f" {keyword} ").alias("keyword"), F.array(*[
            F.struct(F.lit(p).alias("priority"), F.lit(s).alias("strength"), F.lit(label).alias("label"),
                     F.lit(regex).alias("regex")) for p, s, label, regex in own]).alias("own"))
        for keyword, own in signatures().items()])

    def places(rule: Column) -> Column:
        found = F.regexp_extract_all(words, rule.regex, F.lit(0))
        between = F.slice(F.split(words, rule.regex), 1, F.size(found))
        start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, until: INT>>)").alias("spans"))

        def following(so_far: Column, pair: Column) -> Column:
            begin = so_far.at + F.length(pair["between"])
            end = begin + F.length(pair["found"])
            return F.struct(end.alias("at"), F.concat(so_far.spans, F.array(F.struct(begin.alias("start"), end.alias("until")))).alias("spans"))

        pairs = F.zip_with(between, found, lambda b, f: F.struct(b.alias("between"), f.alias("found")))
        return F.transform(F.aggregate(pairs, start, following).spans, lambda s: F.struct(
            s.start.alias("start"), s.until.alias("until"), rule.priority.alias("priority"),
            rule.strength.alias("strength"), rule.label.alias("label")))

    likely = F.flatten(F.transform(F.filter(rules, lambda r: F.contains(words, r.keyword)), lambda r: r.own))
    return F.flatten(F.transform(likely, places))


def _resolved(matches: Column) -> Column:
    """``matches`` without those that lie in another one or overlap one of higher priority."""
    ordered = F.transform(
        F.array_sort(F.transform(matches, lambda m: F.struct(
            m.start.alias("start"), (-m.until).alias("longest"), (-m.priority).alias("order"), m.alias("match")))),
        lambda s: s.match)
    none = F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, until: INT, priority: INT, strength: DOUBLE, label: STRING>>)")

    def keep(kept: Column, match: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        apart = last.isNull() | (match.start >= last.until)
        stronger = (match.until > last.until) & (match.priority > last.priority)
        return F.when(apart, F.concat(kept, F.array(match))) \
            .when(stronger, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(match))).otherwise(kept)

    return F.aggregate(ordered, none, keep)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and statements of every text.

    ``phrases`` maps fixed phrases, in lower-case words, to labels; every
    place where a phrase's words stand side by side counts. Null and empty texts have no words and no
    licence. Repeated and null ids are rows of their own.

    Returns ``id_col``, ``n_words``, ``n_phrases``, ``first_word`` and
    ``last_word`` (start of the first and the last phrase, in words; else
    null), ``phrase_labels`` (sorted array) and ``statements``: struct(start,
    until, priority, strength, label), places in characters of the text's
    words with a space around each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def found_in(words: Column) -> Column:
        places = F.array(*[F.struct(F.lit(label).alias("label"), _phrase_places(words, F.col("n_words"), phrase).alias("at"))
                           for phrase, label in phrases.items()])
        return F.struct(F.filter(places, lambda p: p.at.n > 0).alias("places"),
                        _resolved(_signature_matches(words)).alias("statements"))

    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), count_words(text).alias("n_words"))
    found = rows.select("id", "n_words", F.when(F.col("text").rlike(_hint(phrases)), _once(spaced_words(F.col("text")), found_in))
                        .alias("found"))
    places = F.coalesce("found.places", F.array())
    return found.select(
        F.col("id").alias(id_col), "n_words",
        F.aggregate(places, F.lit(0).cast("long"), lambda n, p: n + p.at.n).alias("n_phrases"),
        F.array_min(F.transform(places, lambda p: p.at.first)).alias("first_word"),
        F.array_max(F.transform(places, lambda p: p.at.last)).alias("last_word"),
        F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))).alias("phrase_labels"),
        F.coalesce("found.statements", F.array()).alias("statements"))
