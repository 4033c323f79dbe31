"""Loading account mapping sheets from workbooks or headed CSV files, with declared types.

Declared types keep codes, accounts and processes as text, so ``0100`` stays ``0100``; white
space inside and around values is kept (the codes are stripped later, by the posting rules,
not by the reader); empty cells read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import LEASE_ACCOUNTS, PASS_ON_ACCOUNTS
from ledgerloom.sources.tables import CSV_OPTIONS
from ledgerloom.sources.workbooks import headed_rows

MAPPING_SCHEMAS = {"lease_accounts": LEASE_ACCOUNTS, "pass_on_accounts": PASS_ON_ACCOUNTS}


# Sheet headers as the mapping workbooks write them, and the column each one lands as.
MAPPING_HEADERS = {
    "Kodeforklaring": "charge_code",
    "picd": "charge_code",
    "pids": "charge_desc",
    "Konto": "account",
    "Kontonavn": "account_name",
    "Prosess": "process",
    "Prosessnavn": "process_name",
    "Konto tekst": "account_text",
    "Periodisering": "accrual",
}


def mapping_table(spark: SparkSession, content: bytes, kind: str) -> DataFrame:
    """A mapping from the first sheet of a workbook, found by header.  Fails on a missing column; the
    accrual column isn't needed."""
    schema = MAPPING_SCHEMAS[kind]
    code = "picd" if "charge_desc" in schema.fieldNames() else "Kodeforklaring"
    names = {h: c for h, c in MAPPING_HEADERS.items() if c in schema.fieldNames() and (c != "charge_code" or h == code)}
    rows, lacking = headed_rows(content, None, names, schema.fieldNames())
    if set(lacking) - {"Periodisering"}:
        raise ValueError(f"the {kind} workbook lacks the columns {', '.join(lacking)}")
    texts = spark.createDataFrame(
        [tuple(row.get(c) for c in schema.fieldNames()) for row in rows], ", ".join(f"{c} string" for c in schema.fieldNames())
    )
    return texts.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_mapping_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a mapping sheet (``lease_accounts`` or ``pass_on_accounts``) from CSV."""
    schema = MAPPING_SCHEMAS[kind]
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
