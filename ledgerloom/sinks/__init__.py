"""Writers for stored tables, postings and per-invoice posting workbooks."""

from ledgerloom.sinks.tables import read_stored, store, write_postings

__all__ = ["read_stored", "store", "write_postings"]
