"""Scalar rules: each expression on hand-picked values, odd ones included."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerloom.functions import (
    accrual_start,
    balancing_segment,
    batch_posting_date,
    gross_amount,
    invoice_period,
    is_prepaid,
    month_prefix,
    net_from_vat,
    period_month,
    strip_code,
    tax_code,
    vehicle_key,
)


def _values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strip_code_removes_every_kind_of_white_space_at_the_ends(spark):
    rows = [(" Leie",), ("Leie\t",), (" Leie　",), ("Adm. gebyr ",), ("  ",), (None,), ("a b",)]
    got = _values(spark, rows, "c string", strip_code("c"))
    assert got == ["Leie", "Leie", "Leie", "Adm. gebyr", "", None, "a b"]


def test_vehicle_key_drops_inner_space_and_upper_cases(spark):
    got = _values(spark, [("ab 12345",), ("AB 12345 ",), (None,)], "v string", vehicle_key("v"))
    assert got == ["AB12345", "AB12345", None]


def test_invoice_period_and_prepaid_flag(spark):
    rows = [("20250101-20250131",), ("202501",), ("2025-01",), ("2025",), (None,), ("202412",), ("202502",)]
    periods = _values(spark, rows, "p string", invoice_period("p"))
    assert periods[:4] == ["2025 - 01", "2025 - 01", "2025 - -0", "2025 - "]
    flags = _values(spark, rows, "p string", is_prepaid("p", dt.date(2024, 12, 15)))
    assert flags == [True, True, False, False, False, False, False]


def test_months_and_accruals_roll_over_the_year(spark):
    df = spark.range(1).select(
        month_prefix(dt.date(2024, 12, 15)).alias("a"),
        accrual_start(dt.date(2024, 12, 15)).alias("b"),
        accrual_start(dt.date(2024, 8, 31)).alias("c"),
        batch_posting_date(F.lit("2024-03.xlsx")).alias("d"),
    )
    assert tuple(df.first()) == ("2024_12_", "01.01.2025", "09.09.2024", dt.date(2024, 3, 15))


def test_period_month_validity(spark):
    rows = [("202413",), ("202400",), ("2024-05",), (" 202405",), ("202405",), (None,)]
    got = _values(spark, rows, "p string", period_month("p"))
    assert got == [None, None, None, None, dt.date(2024, 5, 1), None]


def test_net_gross_tax_code_and_segment(spark):
    rows = [(D("100.00"), D("25.01"), 2), (D("83.30"), D("10.00"), 4), (D("50.00"), D("7.00"), 3), (D("1.00"), None, 2)]
    df = spark.createDataFrame(rows, "amount decimal(28,2), vat decimal(28,2), vat_code int")
    out = df.select(
        net_from_vat("amount", "vat", "vat_code").alias("net"), tax_code("vat_code").alias("tc")
    ).withColumn("gross", gross_amount("net", F.lit(D("1.00")))).collect()
    assert [r["net"] for r in out] == [D("100.04"), D("83.333333"), D("50.00"), None]
    assert [r["tc"] for r in out] == [1, 13, 0, 1]
    assert out[1]["gross"] == D("84.333333")
    segs = _values(spark, [(99389,), (11111,), (None,)], "c bigint", balancing_segment("c"))
    assert segs == ["000726", "000020", "000020"]
