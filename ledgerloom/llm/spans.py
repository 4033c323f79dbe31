"""Text spans as columns: ``array<struct<kind, start, end>>`` in code points, ends exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
NO_SPANS = "CAST(array() AS array<struct<kind:string,start:int,end:int>>)"


def kind_count(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def ordered(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by the order of ``kinds``."""
    rank = F.array(*map(F.lit, kinds))
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]).alias("rank"), s["end"], s["kind"])
    )
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def listing(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
