"""Late postings and corrections of double ones: reference SQL, laws and rows worked out by hand."""

from decimal import Decimal as D

from ledgerloom.operators.corrections import LEDGER_KEYS, next_sheets_with_unit
from ledgerloom.plans import follow_up, follow_up_sql
from ledgerloom.session import source_state_path
from tests.compare import assert_matches_sql, rows_of, same_rows
from tests.fixtures import tables


def _stored(spark, folder, months):
    """Tables of several workbooks below ``folder``; ``months`` gives each one's lease lines and centres."""
    parts = [tables(spark, lease=lease, pass_on=pass_on, centers=centers, batch=batch) for batch, lease, pass_on, centers in months]
    for name in ("lease_lines", "pass_on_lines", "cost_center_source"):
        for part in parts:
            getattr(part, name).write.mode("append").parquet(f"{folder}/{name}.parquet")
    for name in ("lease_accounts", "pass_on_accounts"):
        getattr(parts[0], name).write.parquet(f"{folder}/{name}.parquet")
    listing = spark.createDataFrame([(m[0],) for m in months], "file_name string")
    listing.selectExpr("file_name", "timestamp'2024-01-01' modified_at", "1L size_bytes", "array('x') sheets").write.parquet(f"{folder}/data_files.parquet")
    return str(folder)


def test_catch_up_equals_reference_sql(spark, sf_dir, duck):
    assert_matches_sql(follow_up.catch_up_postings(spark, sf_dir), duck, follow_up_sql.CATCH_UP_POSTINGS_SQL)


def test_corrections_equal_reference_sql(spark, sf_dir, duck):
    assert_matches_sql(follow_up.double_posting_corrections(spark, sf_dir), duck, follow_up_sql.DOUBLE_POSTING_CORRECTIONS_SQL)


# Made-up months: centre 20 gets its unit in February, centre 30 never does.
CHARGE = (20, "AA1", 7001, "Adm", "20240101", "100.00", "25.00", "125.00", 2, 11111)
LOST = (30, "AA2", 7002, "Adm", "20240101", "10.00", "2.50", "12.50", 2, 11111)
MONTHS = [
    ("2024-01.xlsm", [CHARGE, LOST], [], [(1, 10, 5001)]),
    ("2024-02.xlsm", [], [], [(1, 10, 5001), (2, 20, 5002)]),
    ("2024-03.xlsm", [CHARGE], [], [(1, 20, 5003)]),
]


def test_a_held_line_is_posted_by_the_first_sheet_with_a_unit(spark, tmp_path):
    folder = _stored(spark, tmp_path, MONTHS)
    found = follow_up.catch_up_postings(spark, folder, str(tmp_path / "out"))
    rows = found.select("batch_id", "invoice_no", "line_no", "unit", "comment", "net", "tax").orderBy("line_no")
    assert rows_of(rows) == [
        ("2024-02.xlsm", 7001, 1, 5002, "2024_02_Leie", D("100.000000"), D("25.00")),
        ("2024-02.xlsm", 7001, 2, 5002, "2024 - 02_Ørediff", D("0.000000"), D("0.00")),
    ]
    state = source_state_path(spark, "catch_up_postings", folder, str(tmp_path / "out"))
    assert [r["invoice_no"] for r in spark.read.parquet(f"{state}/held_lines").collect()] == [7002]


def test_a_centre_without_a_unit_stays_on_the_register(spark, tmp_path):
    found = follow_up.late_line_register(spark, _stored(spark, tmp_path, MONTHS))
    assert rows_of(found) == [("lease", 30, 1, D("10.00"), "2024-01.xlsm", 2)]


def test_the_register_equals_reference_sql(spark, sf_dir, duck):
    assert_matches_sql(follow_up.late_line_register(spark, sf_dir), duck, follow_up_sql.LATE_LINE_REGISTER_SQL)


def test_the_search_looks_only_forward_and_knows_null_centres(spark):
    maps = spark.createDataFrame(
        [("1", 7, 70), ("2", 7, None), ("3", 7, 71), ("4", 7, 72), ("2", None, 5)], "batch_id string, cost_center long, unit long"
    )
    held = spark.createDataFrame([("2", 7), ("2", 7), ("4", 7), ("1", None), ("1", 9)], "batch_id string, cost_center long")
    same_rows(rows_of(next_sheets_with_unit(held, maps)), [("2", 7, "3"), ("4", 7, None), ("1", None, "2"), ("1", 9, None)])


def test_a_line_sent_twice_is_taken_back_once(spark, tmp_path):
    centers = [(1, 10, 5001), (2, 20, 5002)]
    other = (10, "AA9", 7001, "Ferge", "20240101", "50.00", "6.00", "56.00", 4, 11111)
    months = [("2024-01.xlsm", [CHARGE], [], centers), ("2024-02.xlsm", [CHARGE, other], [], centers), ("2024-03.xlsm", [CHARGE], [], centers)]
    found = follow_up.double_posting_corrections(spark, _stored(spark, tmp_path, months), str(tmp_path / "out"))
    rows = found.select("batch_id", "account", "unit", "net", "tax", "gross")
    same_rows(
        rows_of(rows),
        [
            ("2024-02.xlsm", "640000", 5002, D(-100), D(-25), D(-125)),
            ("2024-03.xlsm", "640000", 5002, D(-100), D(-25), D(-125)),
        ],
    )


def test_keys_are_distinct(spark, sf_dir):
    late, corrections = follow_up.catch_up_postings(spark, sf_dir), follow_up.double_posting_corrections(spark, sf_dir)
    for rows, keys in ((late, ["batch_id", "feed", "invoice_no", "line_no"]), (corrections, LEDGER_KEYS)):
        assert rows.groupBy(*keys).count().where("count > 1").count() == 0
