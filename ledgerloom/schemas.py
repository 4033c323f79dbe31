"""Declared schemas of the landed tables and of the posting outputs.

Declaring types keeps codes, accounts and processes as text (leading zeros survive) and money as
decimals, instead of whatever a reader would infer.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
NET = T.DecimalType(28, 6)

LEASE_LINES = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cost_center", T.LongType()),
        T.StructField("vehicle", T.StringType()),
        T.StructField("invoice_no", T.LongType()),
        T.StructField("charge_code", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("vat", MONEY),
        T.StructField("amount_incl_vat", MONEY),
        T.StructField("vat_code", T.IntegerType()),
        T.StructField("customer_no", T.LongType()),
    ]
)

PASS_ON_LINES = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cost_center", T.LongType()),
        T.StructField("customer_no", T.LongType()),
        T.StructField("charge_code", T.LongType()),
        T.StructField("vehicle", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("vat_code", T.IntegerType()),
        T.StructField("invoice_no", T.LongType()),
        T.StructField("vat", MONEY),
    ]
)

COST_CENTER_SOURCE = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cost_center", T.LongType()),
        T.StructField("unit", T.LongType()),
        T.StructField("cost_center_name", T.StringType()),
    ]
)

LEASE_ACCOUNTS = T.StructType(
    [
        T.StructField("charge_code", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("process", T.StringType()),
        T.StructField("process_name", T.StringType()),
        T.StructField("account_text", T.StringType()),
        T.StructField("accrual", T.StringType()),
    ]
)

PASS_ON_ACCOUNTS = T.StructType(
    [
        T.StructField("charge_code", T.LongType()),
        T.StructField("charge_desc", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("process", T.StringType()),
        T.StructField("process_name", T.StringType()),
        T.StructField("account_text", T.StringType()),
    ]
)

DATA_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("sheets", T.ArrayType(T.StringType())),
    ]
)

TABLE_SCHEMAS = {
    "lease_lines": LEASE_LINES,
    "pass_on_lines": PASS_ON_LINES,
    "cost_center_source": COST_CENTER_SOURCE,
    "lease_accounts": LEASE_ACCOUNTS,
    "pass_on_accounts": PASS_ON_ACCOUNTS,
    "data_files": DATA_FILES,
}

# Sheet names of a supplier workbook and the table each one lands as.
SHEET_TABLES = {
    "Grunnlag_nols": "lease_lines",
    "Grunnlag_pass_on": "pass_on_lines",
    "Konteringsbilag": "cost_center_source",
}

# Columns of the internal postings table, in output order.
POSTING_COLUMNS = [
    "feed",
    "invoice_no",
    "line_no",
    "is_balancing",
    "segment",
    "account",
    "unit",
    "process",
    "comment",
    "net",
    "tax",
    "gross",
    "tax_code",
    "accrual_start",
    "accrual_periods",
]

POSTINGS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("invoice_no", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("is_balancing", T.BooleanType()),
        T.StructField("segment", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("unit", T.LongType()),
        T.StructField("process", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("net", NET),
        T.StructField("tax", MONEY_SUM),
        T.StructField("gross", NET),
        T.StructField("tax_code", T.IntegerType()),
        T.StructField("accrual_start", T.StringType()),
        T.StructField("accrual_periods", T.IntegerType()),
    ]
)

# The 37 headers of a posting sheet, in sheet order, as the ledger import expects them.
SHEET_HEADERS = [
    "Neste godkjenner [NextApproverName]",
    "Balanserende segment [Text61]",
    "Kontokode [AccountCode]",
    "Enhetsnummer [CostCenterCode]",
    "Motpart [Text69]",
    "Prosess [Text25]",
    "Prosjekt [ProjectCode]",
    "Objekt [Text21]",
    "Kommentar [LastComment]",
    "Lastbærer [Text29]",
    "Avgiftsprosent [TaxPercent]",
    "Nettobeløp [NetSum]",
    "Avgiftsbeløp [TaxSum]",
    "Bruttobeløp [GrossSum]",
    "Avgiftskode [TaxCode]",
    "Service [Text65]",
    "Periodisering start [Date1]",
    "Antall perioder [Num1]",
    "Siste godkjenner [LatestApproverName]",
    "Siste kontrollør [LatestReviewerName]",
    "Artikkel [Text41]",
    "Hovedkategori [Text37]",
    "Underkategori [Text39]",
    "Brukstid År [Text1]",
    "Brukstid Mnd [Text2]",
    "Brukstid kommentar [Text3]",
    "Tilknyttet Aktiva [Text17]",
    "Nettobeløp (selskap) [NetSumComp]",
    "Bruttobeløp (selskap) [GrossSumComp]",
    "Artikkel Beskrivelse [Text42]",
    "Matchet nettobeløp [MatchedNetSum]",
    "Matchet antall [MatchedQuantity]",
    "Innkjøpsordrenummer [OrderNumber]",
    "Ordrelinjernummer [OrderRowNumber]",
    "Bestilt mengde [Num10]",
    "Regnskapsår [Text24]",
    "IC Partner [Text49]",
]
