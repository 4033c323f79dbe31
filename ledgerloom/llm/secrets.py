"""Secrets in whole texts: known credential shapes, and strings too random to be words.

Everything runs in the JVM.  Known shapes are found by pattern.  Other long strings are scanned
with a sliding window whose Shannon entropy is kept up to date from the counts of the character
that enters and the one that leaves.  A string counts as a secret when some window is more random
than its character class allows and no allow-list pattern explains it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.spans import ordered

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_START = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_VALUE_CHARS = 12

# Strings of 20 or more characters with a digit among them, or of letters only; each run is looked at once.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}+|[A-Za-z]{20,}+(?![0-9+/_=-]))"
)
WINDOW = 20
# Least entropy of a 20-character window, in bits, by the characters a string is made of.
CLASS_LIMITS = [
    (r"^[0-9a-f]+$|^[0-9A-F]+$", 3.0),
    (r"^[A-Za-z]+$", 3.7),  # above nearly all long words
    (r"^[A-Za-z0-9]+$", 3.6),
    (r"", 3.9),
]
# Random-looking strings that are no secrets: numbers, dates and UUIDs, dashed or joined words, sample values.
ALLOWED = [
    r"^[0-9+/_=-]+$",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|dummy|changeme",
    r"^[a-z]+([-_/][a-z0-9]{1,12})+$",
    r"^[A-Z]?[a-z]{2,}(?:[A-Z][a-z]{2,}){1,30}$",
]
CHUNK = 256


def _running_ends(lengths: Column) -> Column:
    """Running sums of an array, in chunks so that long arrays stay cheap."""

    def sums(values: Column) -> Column:
        start = F.expr("named_struct('total', 0, 'ends', CAST(array() AS array<int>))")
        return F.aggregate(
            values,
            start,
            lambda acc, n: F.struct(
                (acc["total"] + n).alias("total"), F.concat(acc["ends"], F.array(acc["total"] + n)).alias("ends")
            ),
            lambda acc: acc["ends"],
        )

    firsts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(CHUNK))
    chunks = F.transform(firsts, lambda first: sums(F.slice(lengths, first, CHUNK)))
    offsets = F.concat(F.array(F.lit(0)), sums(F.transform(chunks, lambda c: F.coalesce(F.element_at(c, -1), F.lit(0)))))
    return F.flatten(F.zip_with(chunks, F.slice(offsets, 1, F.size(chunks)), lambda c, o: F.transform(c, lambda n: n + o)))


def _matches(text: Column, pattern: str) -> Column:
    """``array<struct<start, found>>``: where a pattern's matches begin, and their text.

    The pieces between matches and the matches alternate, so their lengths add up to places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    steps = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda match, gap: gap + F.length(match))
    return F.zip_with(
        _running_ends(steps), found, lambda end, match: F.struct((end - F.length(match)).alias("start"), match.alias("found"))
    )


def _where_found(text: Column, start: str, pattern: str) -> Column:
    none = F.expr("CAST(array() AS array<struct<start:int,found:string>>)")
    return F.when(text.rlike(start), _matches(text, pattern)).otherwise(none)


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(
        matches,
        lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), (m["start"] + F.length(m["found"])).alias("end")
        ),
    )


def _part(count: Column) -> Column:
    """A character's share of the entropy sum: count times its logarithm."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def _count(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def window_entropy(string: Column) -> Column:
    """The highest Shannon entropy of any window of ``WINDOW`` characters; 0 for shorter strings."""
    start = F.expr("named_struct('window', '', 'parts', 0D, 'least', CAST(NULL AS DOUBLE))")

    def leave(state: Column) -> Column:
        first = F.substring(state["window"], 1, 1)
        n = _count(state["window"], first)
        shorter = F.struct(
            F.substring(state["window"], 2, WINDOW).alias("window"),
            (state["parts"] - _part(n) + _part(n - 1)).alias("parts"),
            state["least"].alias("least"),
        )
        return F.when(F.length(state["window"]) == WINDOW, shorter).otherwise(state)

    def enter(state: Column, char: Column) -> Column:
        n = _count(state["window"], char)
        parts = state["parts"] - _part(n) + _part(n + 1)
        full = F.length(state["window"]) == WINDOW - 1
        return F.struct(
            F.concat(state["window"], char).alias("window"),
            parts.alias("parts"),
            F.when(full, F.least(state["least"], parts)).otherwise(state["least"]).alias("least"),
        )

    def slide(state: Column, char: Column) -> Column:
        return F.element_at(F.transform(F.array(leave(state)), lambda left: enter(left, char)), 1)

    def entropy(state: Column) -> Column:
        return F.coalesce(F.lit(math.log2(WINDOW)) - state["least"] / WINDOW, F.lit(0.0))

    return F.aggregate(F.split(string, ""), start, slide, entropy)


def _is_random(string: Column) -> Column:
    limit = F.lit(CLASS_LIMITS[-1][1])
    for pattern, least in reversed(CLASS_LIMITS[:-1]):
        limit = F.when(string.rlike(pattern), least).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(string) >= limit)


def secret_spans(text: Column) -> Column:
    """Spans of kind ``assign``, ``access``, ``hex`` and ``entropy`` in each whole text, by start.

    A random string that overlaps a known shape adds nothing.  A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    value = lambda found: F.regexp_extract(found, ASSIGN, 1)
    assign = F.filter(_where_found(text, ASSIGN_START, ASSIGN), lambda m: F.length(value(m["found"])) >= MIN_VALUE_CHARS)
    known = F.concat(
        _spans(assign, "assign"),
        _spans(_where_found(text, ACCESS, ACCESS), "access"),
        _spans(_where_found(text, HEX, HEX), "hex"),
    )
    random = _spans(F.filter(_where_found(text, CANDIDATE, CANDIDATE), lambda m: _is_random(m["found"])), "entropy")
    return _with_others(known, random)


def _with_others(known: Column, random: Column) -> Column:
    def both(k: Column) -> Column:
        new = F.filter(random, lambda r: ~F.exists(k, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
        return F.concat(k, new)

    return ordered(F.element_at(F.transform(F.array(known), both), 1), KINDS)
