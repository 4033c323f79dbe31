"""Personal data in whole texts, and the words that give it away.

Addresses and numbers are found by pattern.  A word can reveal one of them without naming it: if it
keeps turning up in texts with the same address, whoever reads the word knows the address.  How much it
reveals is measured over the corpus, as the share of the address's information content that the
word carries (their pointwise mutual information over that content).  Words above the removal
threshold are removed with the personal data, those above the lower one are replaced by their
broader class.

A word and an address count together once for each distinct text that holds both, wherever they stand
in it, so copies of a text are no evidence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import texts_of
from ledgerloom.llm.spans import SPANS_TYPE
from ledgerloom.session import cut_lineage

# Of the words that reveal a value, a "term" is removed and a "hint" replaced by its broader class.
KINDS = ["email", "ip", "card", "phone", "term", "hint"]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A digit that doesn't follow another one, so that a long number is entered only at its start.
ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = regex.compile(r"\p{L}{3,}")

MIN_TEXTS = 5
REMOVE_FROM = 0.95
GENERALISE_FROM = 0.8
TERMS_AT_ONCE = 200_000
PAIRS_AT_ONCE = 100_000
PLACEHOLDERS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "term": ""}

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """The check-sum of payment card numbers."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    reached, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > reached and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            reached = found.end()
            yield start, reached, "email"
        at = text.find("@", max(at + 1, reached))


def personal_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers, by start and then in that order."""
    found = list(_emails(text))
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((*match.span(), "ip"))
    for match in CARD.finditer(text):
        if 12 <= match.end() - match.start():
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*match.span(), "card"))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum("0" <= char <= "9" for char in match[0]) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)


def _values(text: str) -> set[int]:
    """The personal values in a text, as numbers."""
    return {_number(text[start:end].lower()) for start, end, _ in personal_spans(text)}


def _words_beside_values(text: str) -> set[str]:
    """The words of a text that are no part of its personal values."""
    words, reached = set(), 0
    for start, end, _ in personal_spans(text):
        words.update(WORD.findall(text[reached:start]) if start > reached else ())
        reached = max(reached, end)
    return words.union(WORD.findall(text[reached:]))


def revealing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(term, disclosure)``: words that carry at least ``GENERALISE_FROM`` of what identifies some
    personal value, measured over the whole corpus.

    With p(value | word) the share of the word's texts that hold the value, and p(value) the value's
    texts by the corpus's lines, the disclosure is 1 + log p(value | word) / -log p(value).  A word has
    to meet the value in at least ``MIN_TEXTS`` distinct texts.
    """

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(entity, place.as_py()) for place, value in zip(batch.column(0), texts_of(batch.column(1))) for entity in _values(value)]
            columns = list(zip(*rows)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["entity", "place"])

    def words_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, entities in zip(texts_of(batch.column(0)), batch.column(1)):
                words, known = sorted(_words_beside_values(value)), entities.as_py()
                step = max(1, PAIRS_AT_ONCE // max(1, len(words)))
                for first in range(0, len(known), step):
                    some = known[first : first + step]
                    pairs = [pa.array([e for e in some for _ in words], pa.int64()), pa.array(words * len(some), pa.string())]
                    yield pa.RecordBatch.from_arrays(pairs, ["entity", "term"])

    texts = docs.select(F.xxhash64(text).alias("place"), F.col(text).alias("text")).where("text is not null")
    some = texts.where(F.col("text").rlike("[@0-9]"))
    held = cut_lineage(some.mapInArrow(values, "entity long, place long").distinct())
    # Values in fewer texts can't meet any word often enough.
    often = held.groupBy("entity").agg(F.count("*").alias("texts")).where(F.col("texts") >= MIN_TEXTS)
    places = cut_lineage(held.join(often, "entity").groupBy("place").agg(F.collect_list("entity").alias("entities")))
    places = F.broadcast(places) if places.count() <= TERMS_AT_ONCE else places
    beside = some.join(places, "place").dropDuplicates(["place"]).select("text", "entities")
    near = beside.mapInArrow(words_with, "entity long, term string")
    together = cut_lineage(near.groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= MIN_TEXTS))
    terms = together.select("term").distinct()
    n_terms = terms.count()
    if not n_terms:
        return together.select("term", F.lit(0.0).alias("disclosure"))
    # Each of a text's copies counts for its part, so that all together count once.
    copies = cut_lineage(texts.groupBy("place").agg(F.count("*").alias("copies")).where("copies > 1"))
    copies = F.broadcast(copies) if copies.count() <= TERMS_AT_ONCE else copies
    weight = (1 / F.coalesce("copies", F.lit(1))).alias("weight")
    term = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD.pattern), F.lit(0)))).alias("term")
    sums = texts.join(copies, "place", "left").select(weight, term).groupBy("term").agg(F.round(F.sum("weight")).alias("texts"))
    spread = sums.join(F.broadcast(terms) if n_terms <= TERMS_AT_ONCE else terms, "term")
    lines = texts.agg(F.sum(F.size(F.split("text", "\n")))).first()[0]
    total = max(2, lines)
    of_value = together.groupBy("entity").agg(F.max("together").alias("of_value"))
    share = F.least(F.lit(1.0), F.col("together") / F.col("texts"))
    content = F.greatest(F.lit(math.log(2)), F.log(F.lit(float(total)) / F.col("of_value")))
    disclosed = together.join(spread, "term").join(of_value, "entity").select("term", (1 + F.log(share) / content).alias("disclosure"))
    return disclosed.groupBy("term").agg(F.max("disclosure").alias("disclosure")).where(F.col("disclosure") >= GENERALISE_FROM)


def _term_portions(terms: DataFrame) -> Iterator[tuple[dict[str, float], bool]]:
    """The terms in portions of bounded size, each small enough for every task, and whether it is the last."""
    terms = cut_lineage(terms)
    portions = max(1, -(-terms.count() // TERMS_AT_ONCE))
    for portion in range(portions):
        part = terms.where(F.pmod(F.xxhash64("term"), F.lit(portions)) == portion)
        yield {row["term"]: row["disclosure"] for row in part.toLocalIterator()}, portion == portions - 1


def _add_terms(text: str, found: list[Span], terms: dict[str, float]) -> list[Span]:
    """``found``, which is ordered by start, and the revealing words that lie outside of it."""
    added, place, covered = [], 0, 0
    for match in WORD.finditer(text) if terms else ():
        if match[0] in terms:
            while place < len(found) and found[place][0] < match.end():
                covered = max(covered, found[place][1])
                place += 1
            if covered <= match.start():
                added.append((*match.span(), "term" if terms[match[0]] >= REMOVE_FROM else "hint"))
    return sorted(found + added, key=lambda span: (span[0], KINDS.index(span[2]))) if added else found


def _protected(texts: pa.Array, earlier: pa.Array, terms: dict[str, float]) -> Iterator[tuple[str | None, list[Span]]]:
    """Each text with what to protect in it; ``earlier`` holds the spans of earlier passes or null."""
    for text, spans in zip(texts, earlier):
        value, known = text.as_py(), spans.as_py()
        found = personal_spans(value or "") if known is None else [(s["start"], s["end"], s["kind"]) for s in known]
        yield value, _add_terms(value or "", found, terms)


def _spans(text: Column, earlier: Column, terms: dict[str, float]) -> Column:
    @F.arrow_udf(SPANS_TYPE)
    def find(texts: pa.Array, known: pa.Array) -> pa.Array:
        rows = [[{"kind": kind, "start": start, "end": end} for start, end, kind in spans] for _, spans in _protected(texts, known, terms)]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text, earlier)


def with_personal_spans(docs: DataFrame, terms: DataFrame, text: str = "text", name: str = "personal_spans") -> DataFrame:
    """The documents with an array column of what to protect in each: values and revealing terms.

    A null or empty text has none.  Other columns and repeated rows pass through.
    """
    docs = docs.withColumn(name, F.lit(None).cast(SPANS_TYPE))
    for portion, last in _term_portions(terms):
        docs = docs.withColumn(name, _spans(F.col(text), F.col(name), portion))
        docs = docs if last else cut_lineage(docs)
    return docs


def _replacement(word: str, kind: str) -> str:
    if kind == "hint":
        return "<NAME>" if word[0].isupper() else "<WORD>"
    return PLACEHOLDERS[kind]


def replace_spans(text: str, spans: list[Span]) -> str:
    """The text with its spans removed or replaced by what they are."""
    parts, reached = [], 0
    for start, end, kind in spans:
        if start >= reached:
            parts += [text[reached:start], _replacement(text[start:end], kind)]
        reached = max(reached, end)
    return "".join([*parts, text[reached:]])


def without_personal_data(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal values and revealing terms taken out of their texts.

    Finding and replacing are one step, so a task needs one Python worker.  A null text stays null.
    """

    def replaced(earlier: Column, portion: dict[str, float]) -> Column:
        @F.arrow_udf("string")
        def replace(texts: pa.Array, known: pa.Array) -> pa.Array:
            rows = _protected(texts, known, portion)
            return pa.array([value and replace_spans(value, spans) for value, spans in rows], pa.string())

        return replace(F.col(text), earlier)

    found = docs.withColumn("_found", F.lit(None).cast(SPANS_TYPE))
    for portion, last in _term_portions(terms):
        if last:
            return found.withColumn(text, replaced(F.col("_found"), portion)).drop("_found")
        found = cut_lineage(found.withColumn("_found", _spans(F.col(text), F.col("_found"), portion)))
    return docs
