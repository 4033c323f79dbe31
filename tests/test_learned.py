"""Learned reports checked against brute-force Python versions on small invented rows."""

import math
from decimal import Decimal as D

from ledgerloom.operators.anomalies import keyed_lines, line_amount_anomalies
from ledgerloom.operators.suggestions import charge_account_suggestions
from ledgerloom.schemas import LEASE_ACCOUNTS, LEASE_LINES, PASS_ON_ACCOUNTS, PASS_ON_LINES

LEASE_MAP = [
    ("Leie", "640000", "Leie transportmidler", "1100", "Transport", "Leasing", "Ja"),
    ("Bompenger", "710100", "Bompenger", "1100", "Transport", "Bom", "Nei"),
    ("Vask", "704000", None, "1100", "Transport", "Vask", "Nei"),
    ("Drivstoff ", "700000", "Drivstoff", "1100", "Transport", "Drivstoff", "Nei"),
]
PASS_MAP = [
    (110, "Parkeringsavgift", "710200", "Parkering", "1100", "Transport", "Parkering"),
    (140, "Verkstedsfaktura", "702000", "Vedlikehold bil", "1100", "Transport", "Vedlikehold"),
    (141, "Glassreparasjon", "703000", "Skade og reparasjon", "1100", "Transport", "Skade"),
]


def _grams(s):
    p = " " + s.lower() + " "
    return {p[i : i + 3] for i in range(max(len(p) - 2, 1))}


def test_suggestions_match_brute_force(spark):
    # Made-up lease lines: a lower-case spelling, a longer text and a code sharing nothing.
    lines = [
        ("2024-01.xlsm", 2, 1, "A", 1, "leie ", "202401", D("10.00"), D("2.50"), D("12.50"), 2, 1),
        ("2024-01.xlsm", 3, 1, "A", 1, "Bompenger Oslo", "202401", D("5.00"), D("0"), D("5"), 0, 1),
        ("2024-01.xlsm", 4, 1, "A", 1, "zzz", "202401", D("1.00"), D("0"), D("1"), 0, 1),
        ("2024-01.xlsm", 5, 1, "A", 1, None, "202401", None, None, None, 0, 1),
    ]
    pass_lines = [("2024-01.xlsm", 2, 1, 1, 142, "A", D("3.00"), 0, 1, D("0")), ("2024-01.xlsm", 3, 1, 1, 305, "A", D("1"), 0, 1, D("0"))]
    lease_df = spark.createDataFrame(lines, LEASE_LINES)
    pass_df = spark.createDataFrame(pass_lines, PASS_ON_LINES)
    got = {
        (r["feed"], r["code"]): r
        for r in charge_account_suggestions(
            lease_df, pass_df, spark.createDataFrame(LEASE_MAP, LEASE_ACCOUNTS), spark.createDataFrame(PASS_MAP, PASS_ON_ACCOUNTS)
        ).collect()
    }
    texts = []
    for key, acc, name, proc, pname, text, _ in LEASE_MAP:
        if None in (acc, name, proc, pname, text):
            continue
        for t in (key.strip(), name, text):
            texts.append((t, acc))
    for code, desc, acc, name, proc, pname, text in PASS_MAP:
        texts.append((desc, acc))
    for code in ("leie", "Bompenger Oslo", "zzz"):
        a = _grams(code)
        best = max(((len(a & _grams(t)) / len(a | _grams(t)), t, acc) for t, acc in texts), key=lambda x: (x[0], -int(x[2])))
        row = got[("lease", code)]
        if best[0] == 0:
            assert row["account"] is None
        else:
            assert math.isclose(row["score"], round(best[0], 4)) and row["account"] == best[2]
    assert got[("lease", None)]["account"] is None and got[("lease", None)]["lines"] == 1
    assert got[("pass_on", "142")]["account"] == "703000"
    assert got[("pass_on", "305")]["account"] is None


def test_anomalies_match_brute_force(spark):
    # Made-up monthly rent lines of two vehicles; one month is far off, one vehicle is constant.
    amounts = {"AA1": ["100.00", "101.00", "99.00", "100.50", "400.00", "100.00"], "BB 2": ["50.00"] * 4 + ["50.50", "80.00"]}
    rows, r = [], 2
    for veh, series in amounts.items():
        for m, a in enumerate(series, start=1):
            rows.append((f"2024-{m:02d}.xlsm", r, 1, veh, 7, "Leie", f"2024{m:02d}", D(a), D("0"), D(a), 0, 1))
            r += 1
    rows.append(("2024-06.xlsm", r, 1, None, 7, "Leie", "202406", D("999"), D("0"), D("999"), 0, 1))
    lease = spark.createDataFrame(rows, LEASE_LINES)
    empty = spark.createDataFrame([], PASS_ON_LINES)
    got = {(x["batch_id"], x["vehicle"]) for x in line_amount_anomalies(keyed_lines(lease, empty)).collect()}
    lines = [(month, veh.replace(" ", "").upper(), float(a)) for veh, series in amounts.items() for month, a in enumerate(series, 1)]
    lines.append((6, None, 999.0))
    expected = set()
    for month, vehicle, amount in lines:
        prior = [a for m, v, a in lines if m < month and v == vehicle is not None]
        if len(prior) < 3:  # too little history of its own: its charge code's is used
            prior = [a for m, _, a in lines if m < month]
        if len(prior) < 3:
            continue
        mean = sum(prior) / len(prior)
        sd = math.sqrt(max(sum(x * x for x in prior) / len(prior) - mean * mean, 0))
        if min(prior) == max(prior):
            hit = abs(amount - prior[0]) > 1.0
        else:
            hit = abs(amount - mean) / sd > 4 and abs(amount - mean) > 0.25 * abs(mean)
        if hit:
            expected.add((f"2024-{month:02d}.xlsm", vehicle))
    assert got == expected and {("2024-05.xlsm", "AA1"), ("2024-06.xlsm", None)} <= got
