"""Reference SQL (DuckDB dialect) stating what the monthly jobs return.

Each constant is one SELECT over views named like the landed tables.  Tests run them in DuckDB
and compare with the Spark jobs row for row.  They are written for clarity, not speed: copies are
removed with DISTINCT, the first sheet row with row_number(), and the charge and account sums are
kept as two separate steps.
"""

# The characters Python's str.isspace() accepts, by code point: the ASCII controls 9-13 and
# 28-31, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_WHITESPACE = " || ".join(
    f"chr({c})"
    for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760]
    + list(range(8192, 8203))
    + [8232, 8233, 8239, 8287, 12288]
)

STRIP = "trim({col}, (SELECT s FROM ws))"

_LATEST = f"""
ws AS (SELECT {_WHITESPACE} AS s),
batch AS (SELECT max(file_name) AS b FROM data_files WHERE NOT starts_with(file_name, '~$')),
params AS (
  SELECT make_date(CAST(substr(b, 1, 4) AS INTEGER), CAST(substr(b, 6, 2) AS INTEGER), 15) AS d,
         make_date(CAST(substr(b, 1, 4) AS INTEGER), CAST(substr(b, 6, 2) AS INTEGER), 15)
           + INTERVAL 1 MONTH AS nxt
  FROM batch),
ll AS (SELECT DISTINCT * FROM lease_lines WHERE batch_id = (SELECT b FROM batch)),
pl AS (SELECT DISTINCT * FROM pass_on_lines WHERE batch_id = (SELECT b FROM batch)),
ccs AS (SELECT DISTINCT * FROM cost_center_source WHERE batch_id = (SELECT b FROM batch)),
ccm AS (
  SELECT cost_center, unit FROM (
    SELECT cost_center, unit, row_number() OVER (PARTITION BY cost_center ORDER BY row_no) AS rn
    FROM ccs) WHERE rn = 1),
llu AS (SELECT l.*, m.unit FROM ll l LEFT JOIN ccm m ON l.cost_center IS NOT DISTINCT FROM m.cost_center),
plu AS (SELECT l.*, m.unit FROM pl l LEFT JOIN ccm m ON l.cost_center IS NOT DISTINCT FROM m.cost_center),
la AS (
  SELECT {STRIP.format(col="charge_code")} AS charge_code, account, account_name, process,
         process_name, account_text
  FROM lease_accounts)"""

_LEASE_TOTALS = f"""
lct AS (
  SELECT unit, invoice_no, {STRIP.format(col="charge_code")} AS code,
         coalesce(substr(period, 1, 6) = strftime((SELECT nxt FROM params), '%Y%m'), false) AS prepaid,
         vat_code, customer_no,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
         CAST(coalesce(sum(vat), 0) AS DECIMAL(28,2)) AS vat,
         CAST(coalesce(sum(amount_incl_vat), 0) AS DECIMAL(28,2)) AS amount_incl_vat
  FROM llu
  WHERE unit IS NOT NULL AND invoice_no IS NOT NULL AND charge_code IS NOT NULL
    AND vat_code IS NOT NULL AND customer_no IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6),
lat AS (
  SELECT t.unit, t.invoice_no, t.prepaid, a.account, a.account_name, a.process, a.process_name,
         a.account_text, t.vat_code, t.customer_no,
         CAST(sum(t.amount) AS DECIMAL(28,2)) AS amount, CAST(sum(t.vat) AS DECIMAL(28,2)) AS vat
  FROM lct t JOIN la a ON t.code = a.charge_code
  WHERE a.account IS NOT NULL AND a.account_name IS NOT NULL AND a.process IS NOT NULL
    AND a.process_name IS NOT NULL AND a.account_text IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10)"""


def _pass_on_totals(by_vehicle: bool) -> str:
    veh = ", vehicle" if by_vehicle else ""
    veh_t = ", t.vehicle" if by_vehicle else ""
    veh_cond = " AND vehicle IS NOT NULL" if by_vehicle else ""
    n = 6 if by_vehicle else 5
    m = 11 if by_vehicle else 10
    return f"""
pct AS (
  SELECT unit, customer_no, charge_code, vat_code, invoice_no{veh},
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
         CAST(coalesce(sum(vat), 0) AS DECIMAL(28,2)) AS vat
  FROM plu
  WHERE unit IS NOT NULL AND customer_no IS NOT NULL AND charge_code IS NOT NULL
    AND vat_code IS NOT NULL AND invoice_no IS NOT NULL{veh_cond}
  GROUP BY {", ".join(str(i) for i in range(1, n + 1))}),
pat AS (
  SELECT t.unit, t.customer_no, t.vat_code, t.invoice_no, a.charge_desc, a.account, a.account_name,
         a.process, a.process_name, a.account_text{veh_t},
         CAST(sum(t.amount) AS DECIMAL(28,2)) AS amount, CAST(sum(t.vat) AS DECIMAL(28,2)) AS vat
  FROM pct t JOIN pass_on_accounts a ON t.charge_code = a.charge_code
  WHERE a.charge_desc IS NOT NULL AND a.account IS NOT NULL AND a.account_name IS NOT NULL
    AND a.process IS NOT NULL AND a.process_name IS NOT NULL AND a.account_text IS NOT NULL
  GROUP BY {", ".join(str(i) for i in range(1, m + 1))})"""


def _postings(feed: str, groups: str, order: str, by_vehicle: bool = False) -> str:
    lease = feed == "lease"
    if lease:
        comment = (
            "CASE WHEN prepaid THEN strftime((SELECT nxt FROM params), '%Y_%m_') "
            "ELSE strftime((SELECT d FROM params), '%Y_%m_') END || account_text"
        )
        start = "CASE WHEN prepaid THEN strftime((SELECT nxt FROM params), '%m.%m.%Y') END"
        periods = "CAST(CASE WHEN prepaid THEN 1 END AS INTEGER)"
        bal_month = "strftime((SELECT d FROM params), '%Y - %m')"
    else:
        comment = "strftime((SELECT d FROM params), '%Y_%m_') || account_text"
        start = "CAST(NULL AS VARCHAR)"
        periods = "CAST(NULL AS INTEGER)"
        bal_month = "strftime((SELECT d FROM params), '%Y_%m')"
    veh = ", vehicle" if by_vehicle else ""
    veh_null = ", CAST(NULL AS VARCHAR)" if by_vehicle else ""
    segment = "CASE WHEN head_customer = 99389 THEN '000726' ELSE '000020' END"
    return f""",
gnet AS (
  SELECT *, CAST(CASE WHEN vat_code = 2 THEN vat * 4 WHEN vat_code = 4 THEN vat / 0.12
                      ELSE amount END AS DECIMAL(28,6)) AS net
  FROM {groups}),
num AS (
  SELECT *, row_number() OVER w AS line_no,
         first_value(customer_no) OVER w AS head_customer,
         first_value(unit) OVER w AS head_unit,
         count(*) OVER (PARTITION BY invoice_no) AS n,
         sum(amount) OVER (PARTITION BY invoice_no) AS inv_amount,
         sum(net) OVER (PARTITION BY invoice_no) AS inv_net
  FROM gnet
  WINDOW w AS (PARTITION BY invoice_no ORDER BY {order}))
SELECT '{feed}' AS feed, invoice_no, CAST(line_no AS INTEGER) AS line_no, false AS is_balancing,
       {segment} AS segment, account, unit, process, {comment} AS comment,
       net, CAST(vat AS DECIMAL(28,2)) AS tax, CAST(net + vat AS DECIMAL(28,6)) AS gross,
       CAST(CASE WHEN vat_code = 2 THEN 1 WHEN vat_code = 4 THEN 13 ELSE 0 END AS INTEGER) AS tax_code,
       {start} AS accrual_start, {periods} AS accrual_periods{veh}
FROM num
UNION ALL
SELECT '{feed}', invoice_no, CAST(n + 1 AS INTEGER), true, {segment}, '779000', head_unit, '0000',
       {bal_month} || '_Ørediff',
       CAST(inv_amount - inv_net AS DECIMAL(28,6)), CAST(0 AS DECIMAL(28,2)),
       CAST(inv_amount - inv_net AS DECIMAL(28,6)), CAST(0 AS INTEGER),
       CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER){veh_null}
FROM num WHERE line_no = 1"""


_LEASE_ORDER = (
    "unit, prepaid DESC, account, account_name, process, process_name, account_text, vat_code, customer_no"
)
_PASS_ON_ORDER = (
    "account_text, unit, customer_no, vat_code, charge_desc, account, account_name, process, process_name"
)

LATEST_BATCH_SQL = """
SELECT file_name, modified_at FROM data_files
WHERE file_name = (SELECT max(file_name) FROM data_files WHERE NOT starts_with(file_name, '~$'))"""

COST_CENTER_MAP_SQL = f"WITH {_LATEST}\nSELECT cost_center, unit, (SELECT b FROM batch) AS batch_id FROM ccm"

LEASE_LINES_WITH_UNITS_SQL = f"WITH {_LATEST}\nSELECT * FROM llu"

PASS_ON_LINES_WITH_UNITS_SQL = f"WITH {_LATEST}\nSELECT * FROM plu"

LEASE_LINES_WITH_ACCOUNTS_SQL = f"""WITH {_LATEST}
SELECT l.batch_id, l.row_no, l.cost_center, l.vehicle, l.invoice_no,
       {STRIP.format(col="l.charge_code")} AS charge_code, l.period, l.amount, l.vat,
       l.amount_incl_vat, l.vat_code, l.customer_no, l.unit,
       a.account, a.account_name, a.process, a.process_name, a.account_text
FROM llu l LEFT JOIN la a ON {STRIP.format(col="l.charge_code")} = a.charge_code"""

PASS_ON_LINES_WITH_ACCOUNTS_SQL = f"""WITH {_LATEST}
SELECT l.*, a.charge_desc, a.account, a.account_name, a.process, a.process_name, a.account_text
FROM plu l LEFT JOIN pass_on_accounts a ON l.charge_code = a.charge_code"""

NORMALIZED_LEASE_ACCOUNTS_SQL = f"""WITH {_LATEST}
SELECT * FROM la"""

LEASE_CHARGE_TOTALS_SQL = f"WITH {_LATEST},{_LEASE_TOTALS}\nSELECT * FROM lct"

LEASE_ACCOUNT_TOTALS_SQL = f"WITH {_LATEST},{_LEASE_TOTALS}\nSELECT * FROM lat"

PASS_ON_CHARGE_TOTALS_SQL = f"WITH {_LATEST},{_pass_on_totals(False)}\nSELECT * FROM pct"

PASS_ON_VEHICLE_TOTALS_SQL = f"""WITH {_LATEST},{_pass_on_totals(True)}
SELECT unit, customer_no, charge_code, vehicle, vat_code, invoice_no, amount, vat FROM pct"""

PASS_ON_ACCOUNT_TOTALS_SQL = f"WITH {_LATEST},{_pass_on_totals(False)}\nSELECT * FROM pat"

LEASE_POSTINGS_SQL = f"WITH {_LATEST},{_LEASE_TOTALS}{_postings('lease', 'lat', _LEASE_ORDER)}"

PASS_ON_POSTINGS_SQL = (
    f"WITH {_LATEST},{_pass_on_totals(False)}{_postings('pass_on', 'pat', _PASS_ON_ORDER)}"
)

PASS_ON_POSTINGS_BY_VEHICLE_SQL = (
    f"WITH {_LATEST},{_pass_on_totals(True)}"
    f"{_postings('pass_on', 'pat', _PASS_ON_ORDER + ', vehicle', by_vehicle=True)}"
)

POSTING_RUN_SQL = f"({LEASE_POSTINGS_SQL})\nUNION ALL\n({PASS_ON_POSTINGS_SQL})"

BALANCING_LINES_SQL = f"SELECT * FROM ({POSTING_RUN_SQL}) WHERE is_balancing"

ROUNDING_ALERTS_SQL = (
    f"SELECT feed, invoice_no, net AS residual FROM ({POSTING_RUN_SQL}) "
    "WHERE is_balancing AND abs(net) > 100"
)

INVOICE_RECONCILIATION_SQL = f"""
SELECT feed, invoice_no,
       CAST(count(*) FILTER (WHERE NOT is_balancing) AS BIGINT) AS lines,
       CAST(sum(net) AS DECIMAL(28,2)) AS invoiced,
       CAST(sum(net) FILTER (WHERE NOT is_balancing) AS DECIMAL(28,6)) AS posted_net,
       CAST(sum(net) FILTER (WHERE is_balancing) AS DECIMAL(28,6)) AS residual
FROM ({POSTING_RUN_SQL}) GROUP BY feed, invoice_no"""

MAPPING_CHECK_SQL = f"""WITH {_LATEST}
SELECT DISTINCT 'lease' AS feed, {STRIP.format(col="l.charge_code")} AS code FROM ll l
WHERE NOT EXISTS (SELECT 1 FROM la a WHERE a.charge_code IS NOT DISTINCT FROM {STRIP.format(col="l.charge_code")})
UNION
SELECT DISTINCT 'pass_on', CAST(p.charge_code AS VARCHAR) FROM pl p
WHERE NOT EXISTS (SELECT 1 FROM pass_on_accounts a WHERE a.charge_code IS NOT DISTINCT FROM p.charge_code)"""

REJECTED_LINES_SQL = f"""WITH {_LATEST},
lgood AS (
  SELECT DISTINCT charge_code FROM la
  WHERE account IS NOT NULL AND account_name IS NOT NULL AND process IS NOT NULL
    AND process_name IS NOT NULL AND account_text IS NOT NULL),
pgood AS (
  SELECT DISTINCT charge_code FROM pass_on_accounts
  WHERE charge_desc IS NOT NULL AND account IS NOT NULL AND account_name IS NOT NULL
    AND process IS NOT NULL AND process_name IS NOT NULL AND account_text IS NOT NULL),
lr AS (
  SELECT 'lease' AS feed, batch_id, row_no, invoice_no,
         CASE WHEN unit IS NULL THEN 'no_unit'
              WHEN invoice_no IS NULL OR charge_code IS NULL OR vat_code IS NULL OR customer_no IS NULL
                THEN 'null_key'
              WHEN NOT EXISTS (SELECT 1 FROM lgood g WHERE g.charge_code = {STRIP.format(col="llu.charge_code")})
                THEN 'no_account' END AS reason,
         amount, vat
  FROM llu),
pr AS (
  SELECT 'pass_on' AS feed, batch_id, row_no, invoice_no,
         CASE WHEN unit IS NULL THEN 'no_unit'
              WHEN invoice_no IS NULL OR charge_code IS NULL OR vat_code IS NULL OR customer_no IS NULL
                THEN 'null_key'
              WHEN NOT EXISTS (SELECT 1 FROM pgood g WHERE g.charge_code = plu.charge_code)
                THEN 'no_account' END AS reason,
         amount, vat
  FROM plu)
SELECT * FROM lr WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM pr WHERE reason IS NOT NULL"""

INVOICE_HEADS_SQL = f"""
SELECT p.feed, p.invoice_no, h.customer_no, h.unit, p.segment
FROM ({POSTING_RUN_SQL}) p
JOIN (
  WITH {_LATEST},{_LEASE_TOTALS},{_pass_on_totals(False)[1:]},
  lh AS (SELECT 'lease' AS feed, invoice_no, customer_no, unit,
                row_number() OVER (PARTITION BY invoice_no ORDER BY {_LEASE_ORDER}) AS rn FROM lat),
  ph AS (SELECT 'pass_on' AS feed, invoice_no, customer_no, unit,
                row_number() OVER (PARTITION BY invoice_no ORDER BY {_PASS_ON_ORDER}) AS rn FROM pat)
  SELECT feed, invoice_no, customer_no, unit FROM lh WHERE rn = 1
  UNION ALL
  SELECT feed, invoice_no, customer_no, unit FROM ph WHERE rn = 1
) h ON p.feed = h.feed AND p.invoice_no = h.invoice_no
WHERE p.line_no = 1"""


def _posting_sheet_sql() -> str:
    from ledgerloom.operators.layout import FILLED
    from ledgerloom.schemas import SHEET_HEADERS

    cols = []
    for pos, header in enumerate(SHEET_HEADERS, start=1):
        source = FILLED.get(pos)
        quoted = '"' + header.replace('"', '""') + '"'
        if source is None or source == "vehicle":
            cols.append(f"CAST(NULL AS VARCHAR) AS {quoted}")
        else:
            cols.append(f"{source} AS {quoted}")
    return f"SELECT feed, invoice_no, line_no, {', '.join(cols)} FROM ({POSTING_RUN_SQL})"


POSTING_SHEETS_SQL = _posting_sheet_sql()
