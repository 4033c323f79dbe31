"""ledgerloom: turn supplier vehicle-lease invoice lines into balanced ledger postings on Spark.

The package is organised the way the data flows:

* ``functions``  - scalar business rules as Spark ``Column`` expressions (codes, months, VAT).
* ``sources``    - readers for the landed tables, workbook archives and mapping sheets.
* ``operators``  - ``DataFrame -> DataFrame`` steps: maps, totals, the posting core, checks, reports.
* ``sinks``      - writers for postings tables and per-invoice posting workbooks.
* ``plans``      - runnable jobs that read a folder of tables and return a DataFrame.
* ``streaming``  - the same jobs fed by Structured Streaming.
"""

from ledgerloom.rules import PostingRules

__all__ = ["PostingRules"]
__version__ = "0.1.0"
