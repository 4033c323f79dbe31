"""Reference SQL (DuckDB dialect) for the year of postings and the reports over it.

Every batch is posted with its own map and with the 15th of its month as posting date; a
(batch, feed) with an unmapped code posts nothing.
"""

from ledgerloom.plans.monthly_sql import STRIP, _WHITESPACE

_EVERY = f"""
ws AS (SELECT {_WHITESPACE} AS s),
ll AS (SELECT DISTINCT * FROM lease_lines),
pl AS (SELECT DISTINCT * FROM pass_on_lines),
ccs AS (SELECT DISTINCT * FROM cost_center_source),
ccm AS (
  SELECT batch_id, cost_center, unit FROM (
    SELECT batch_id, cost_center, unit,
           row_number() OVER (PARTITION BY batch_id, cost_center ORDER BY row_no) AS rn
    FROM ccs) WHERE rn = 1),
llu AS (
  SELECT l.*, m.unit,
         make_date(CAST(substr(l.batch_id, 1, 4) AS INTEGER), CAST(substr(l.batch_id, 6, 2) AS INTEGER), 15) AS d
  FROM ll l LEFT JOIN ccm m ON l.batch_id = m.batch_id AND l.cost_center IS NOT DISTINCT FROM m.cost_center),
plu AS (
  SELECT l.*, m.unit,
         make_date(CAST(substr(l.batch_id, 1, 4) AS INTEGER), CAST(substr(l.batch_id, 6, 2) AS INTEGER), 15) AS d
  FROM pl l LEFT JOIN ccm m ON l.batch_id = m.batch_id AND l.cost_center IS NOT DISTINCT FROM m.cost_center),
la AS (
  SELECT {STRIP.format(col="charge_code")} AS charge_code, account, account_name, process,
         process_name, account_text
  FROM lease_accounts),
failed AS (
  SELECT DISTINCT batch_id, 'lease' AS feed FROM ll l
  WHERE NOT EXISTS (SELECT 1 FROM la a WHERE a.charge_code IS NOT DISTINCT FROM {STRIP.format(col="l.charge_code")})
  UNION
  SELECT DISTINCT batch_id, 'pass_on' FROM pl p
  WHERE NOT EXISTS (SELECT 1 FROM pass_on_accounts a WHERE a.charge_code IS NOT DISTINCT FROM p.charge_code)),
lct AS (
  SELECT batch_id, d, unit, invoice_no, {STRIP.format(col="charge_code")} AS code,
         coalesce(substr(period, 1, 6) = strftime(d + INTERVAL 1 MONTH, '%Y%m'), false) AS prepaid,
         vat_code, customer_no,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
         CAST(coalesce(sum(vat), 0) AS DECIMAL(28,2)) AS vat
  FROM llu
  WHERE unit IS NOT NULL AND invoice_no IS NOT NULL AND charge_code IS NOT NULL
    AND vat_code IS NOT NULL AND customer_no IS NOT NULL
    AND batch_id NOT IN (SELECT batch_id FROM failed WHERE feed = 'lease')
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8),
lat AS (
  SELECT t.batch_id, t.d, t.unit, t.invoice_no, t.prepaid, a.account, a.account_name, a.process,
         a.process_name, a.account_text, t.vat_code, t.customer_no,
         CAST(sum(t.amount) AS DECIMAL(28,2)) AS amount, CAST(sum(t.vat) AS DECIMAL(28,2)) AS vat
  FROM lct t JOIN la a ON t.code = a.charge_code
  WHERE a.account IS NOT NULL AND a.account_name IS NOT NULL AND a.process IS NOT NULL
    AND a.process_name IS NOT NULL AND a.account_text IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12),
pct AS (
  SELECT batch_id, d, unit, customer_no, charge_code, vat_code, invoice_no,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
         CAST(coalesce(sum(vat), 0) AS DECIMAL(28,2)) AS vat
  FROM plu
  WHERE unit IS NOT NULL AND customer_no IS NOT NULL AND charge_code IS NOT NULL
    AND vat_code IS NOT NULL AND invoice_no IS NOT NULL
    AND batch_id NOT IN (SELECT batch_id FROM failed WHERE feed = 'pass_on')
  GROUP BY 1, 2, 3, 4, 5, 6, 7),
pat AS (
  SELECT t.batch_id, t.d, t.unit, t.customer_no, t.vat_code, t.invoice_no, a.charge_desc, a.account,
         a.account_name, a.process, a.process_name, a.account_text,
         CAST(sum(t.amount) AS DECIMAL(28,2)) AS amount, CAST(sum(t.vat) AS DECIMAL(28,2)) AS vat
  FROM pct t JOIN pass_on_accounts a ON t.charge_code = a.charge_code
  WHERE a.charge_desc IS NOT NULL AND a.account IS NOT NULL AND a.account_name IS NOT NULL
    AND a.process IS NOT NULL AND a.process_name IS NOT NULL AND a.account_text IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)"""


def _feed(feed: str, groups: str, order: str) -> str:
    lease = feed == "lease"
    if lease:
        comment = (
            "CASE WHEN prepaid THEN strftime(d + INTERVAL 1 MONTH, '%Y_%m_') "
            "ELSE strftime(d, '%Y_%m_') END || account_text"
        )
        start = "CASE WHEN prepaid THEN strftime(d + INTERVAL 1 MONTH, '%m.%m.%Y') END"
        periods = "CAST(CASE WHEN prepaid THEN 1 END AS INTEGER)"
        bal = "strftime(d, '%Y - %m')"
    else:
        comment = "strftime(d, '%Y_%m_') || account_text"
        start = "CAST(NULL AS VARCHAR)"
        periods = "CAST(NULL AS INTEGER)"
        bal = "strftime(d, '%Y_%m')"
    seg = "CASE WHEN head_customer = 99389 THEN '000726' ELSE '000020' END"
    return f"""
{feed}_net AS (
  SELECT *, CAST(CASE WHEN vat_code = 2 THEN vat * 4 WHEN vat_code = 4 THEN vat / 0.12
                      ELSE amount END AS DECIMAL(28,6)) AS net
  FROM {groups}),
{feed}_num AS (
  SELECT *, row_number() OVER w AS line_no,
         first_value(customer_no) OVER w AS head_customer,
         first_value(unit) OVER w AS head_unit,
         count(*) OVER (PARTITION BY batch_id, invoice_no) AS n,
         sum(amount) OVER (PARTITION BY batch_id, invoice_no) AS inv_amount,
         sum(net) OVER (PARTITION BY batch_id, invoice_no) AS inv_net
  FROM {feed}_net
  WINDOW w AS (PARTITION BY batch_id, invoice_no ORDER BY {order})),
{feed}_rows AS (
  SELECT batch_id, '{feed}' AS feed, invoice_no, CAST(line_no AS INTEGER) AS line_no,
         false AS is_balancing, {seg} AS segment, account, unit, process, {comment} AS comment,
         net, CAST(vat AS DECIMAL(28,2)) AS tax, CAST(net + vat AS DECIMAL(28,6)) AS gross,
         CAST(CASE WHEN vat_code = 2 THEN 1 WHEN vat_code = 4 THEN 13 ELSE 0 END AS INTEGER) AS tax_code,
         {start} AS accrual_start, {periods} AS accrual_periods
  FROM {feed}_num
  UNION ALL
  SELECT batch_id, '{feed}', invoice_no, CAST(n + 1 AS INTEGER), true, {seg}, '779000', head_unit,
         '0000', {bal} || '_Ørediff',
         CAST(inv_amount - inv_net AS DECIMAL(28,6)), CAST(0 AS DECIMAL(28,2)),
         CAST(inv_amount - inv_net AS DECIMAL(28,6)), CAST(0 AS INTEGER),
         CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER)
  FROM {feed}_num WHERE line_no = 1)"""


_HISTORY_CTES = (
    f"WITH {_EVERY},"
    + _feed(
        "lease",
        "lat",
        "unit, prepaid DESC, account, account_name, process, process_name, account_text, vat_code, customer_no",
    )
    + ","
    + _feed(
        "pass_on",
        "pat",
        "account_text, unit, customer_no, vat_code, charge_desc, account, account_name, process, process_name",
    )
    + ",\nhist AS (SELECT * FROM lease_rows UNION ALL SELECT * FROM pass_on_rows)\n"
)

POSTING_HISTORY_SQL = _HISTORY_CTES + "SELECT * FROM hist"

ALERT_HISTORY_SQL = (
    _HISTORY_CTES
    + "SELECT batch_id, feed, invoice_no, net AS residual FROM hist WHERE is_balancing AND abs(net) > 100"
)

MONTHLY_ACCOUNT_LEDGER_SQL = _HISTORY_CTES + """
SELECT substr(batch_id, 1, 7) AS month, segment, account, process, unit, tax_code,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(net) AS DECIMAL(28,6)) AS net,
       CAST(sum(tax) AS DECIMAL(28,2)) AS tax, CAST(sum(gross) AS DECIMAL(28,6)) AS gross
FROM hist GROUP BY 1, 2, 3, 4, 5, 6"""

UNIT_COSTS_BY_MONTH_SQL = _HISTORY_CTES + """
SELECT unit, substr(batch_id, 1, 7) AS month,
       CAST(coalesce(sum(net) FILTER (WHERE feed = 'lease'), 0) AS DECIMAL(28,6)) AS lease_net,
       CAST(coalesce(sum(net) FILTER (WHERE feed = 'pass_on'), 0) AS DECIMAL(28,6)) AS pass_on_net,
       CAST(coalesce(sum(net) FILTER (WHERE feed = 'lease'), 0)
            + coalesce(sum(net) FILTER (WHERE feed = 'pass_on'), 0) AS DECIMAL(28,6)) AS total_net
FROM hist WHERE NOT is_balancing GROUP BY 1, 2"""

_UNIT_ACCOUNT_MONTHS = """,
uam AS (
  SELECT unit, account, substr(batch_id, 1, 7) AS month, CAST(sum(net) AS DECIMAL(28,6)) AS net
  FROM hist WHERE NOT is_balancing GROUP BY 1, 2, 3)
"""

UNIT_COST_CHANGES_SQL = _HISTORY_CTES + _UNIT_ACCOUNT_MONTHS + """
SELECT unit, account, month, net,
       CAST(lag(net) OVER (PARTITION BY unit, account ORDER BY month) AS DECIMAL(28,6)) AS prev_net,
       CAST(net - lag(net) OVER (PARTITION BY unit, account ORDER BY month) AS DECIMAL(28,6)) AS change
FROM uam"""

YEAR_TO_DATE_UNIT_COSTS_SQL = _HISTORY_CTES + _UNIT_ACCOUNT_MONTHS + """
SELECT unit, account, month, net,
       CAST(sum(net) OVER (PARTITION BY unit, account, substr(month, 1, 4) ORDER BY month
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,6)) AS ytd_net
FROM uam"""

CUSTOMER_SEGMENT_TOTALS_SQL = _HISTORY_CTES + """
SELECT substr(batch_id, 1, 7) AS month, feed, segment,
       CAST(count(DISTINCT (batch_id, invoice_no)) AS BIGINT) AS invoices,
       CAST(sum(net) AS DECIMAL(28,6)) AS net, CAST(sum(tax) AS DECIMAL(28,2)) AS tax
FROM hist GROUP BY 1, 2, 3"""

POSTING_CONTROL_TOTALS_SQL = _HISTORY_CTES + """,
inp AS (
  SELECT batch_id, 'lease' AS feed, count(*) AS input_lines,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS input_amount FROM ll GROUP BY 1
  UNION ALL
  SELECT batch_id, 'pass_on', count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) FROM pl GROUP BY 1),
lgood AS (
  SELECT DISTINCT charge_code FROM la
  WHERE account IS NOT NULL AND account_name IS NOT NULL AND process IS NOT NULL
    AND process_name IS NOT NULL AND account_text IS NOT NULL),
pgood AS (
  SELECT DISTINCT charge_code FROM pass_on_accounts
  WHERE charge_desc IS NOT NULL AND account IS NOT NULL AND account_name IS NOT NULL
    AND process IS NOT NULL AND process_name IS NOT NULL AND account_text IS NOT NULL),
rej AS (
  SELECT batch_id, 'lease' AS feed, amount FROM llu
  WHERE unit IS NULL OR invoice_no IS NULL OR charge_code IS NULL OR vat_code IS NULL OR customer_no IS NULL
     OR NOT EXISTS (SELECT 1 FROM lgood g WHERE g.charge_code = {strip})
  UNION ALL
  SELECT batch_id, 'pass_on', amount FROM plu
  WHERE unit IS NULL OR invoice_no IS NULL OR charge_code IS NULL OR vat_code IS NULL OR customer_no IS NULL
     OR NOT EXISTS (SELECT 1 FROM pgood g WHERE g.charge_code = plu.charge_code)),
rej_t AS (SELECT batch_id, feed, count(*) AS n, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amt
          FROM rej GROUP BY 1, 2),
post AS (SELECT batch_id, feed, count(DISTINCT invoice_no) AS invoices,
                CAST(sum(net) AS DECIMAL(28,6)) AS net, CAST(sum(tax) AS DECIMAL(28,2)) AS tax
         FROM hist GROUP BY 1, 2)
SELECT i.batch_id, i.feed, CAST(i.input_lines AS BIGINT) AS input_lines, i.input_amount,
       p.invoices IS NOT NULL AS posted,
       CAST(CASE WHEN p.invoices IS NOT NULL THEN coalesce(r.n, 0) END AS BIGINT) AS rejected_lines,
       CAST(CASE WHEN p.invoices IS NOT NULL THEN coalesce(r.amt, 0) END AS DECIMAL(28,2)) AS rejected_amount,
       CAST(p.invoices AS BIGINT) AS invoices, p.net, p.tax
FROM inp i
LEFT JOIN post p ON i.batch_id = p.batch_id AND i.feed = p.feed
LEFT JOIN rej_t r ON i.batch_id = r.batch_id AND i.feed = r.feed""".replace(
    "{strip}", STRIP.format(col="llu.charge_code")
)

RECOGNIZED_UNIT_COSTS_SQL = _HISTORY_CTES + """,
p AS (
  SELECT unit, account, substr(batch_id, 1, 7) AS month, coalesce(accrual_periods, 0) = 1 AS prepaid, net
  FROM hist WHERE NOT is_balancing),
entries AS (
  SELECT unit, account, month, net AS posted, CASE WHEN prepaid THEN net ELSE 0 END AS deferred, 0 AS released FROM p
  UNION ALL
  SELECT unit, account, strftime(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m'), 0, 0, net FROM p WHERE prepaid)
SELECT unit, account, month, CAST(sum(posted) AS DECIMAL(28,6)) AS posted_net,
       CAST(sum(deferred) AS DECIMAL(28,6)) AS deferred_net, CAST(sum(released) AS DECIMAL(28,6)) AS released_net,
       CAST(sum(posted) - sum(deferred) + sum(released) AS DECIMAL(28,6)) AS recognized_net
FROM entries GROUP BY 1, 2, 3"""

# The same year with the newest cost-centre sheet as every batch's map.
_RESTATED_CTES = _HISTORY_CTES.replace(
    "FROM ccs) WHERE rn = 1)",
    """FROM (
      SELECT b.batch_id, c.row_no, c.cost_center, c.unit
      FROM (SELECT DISTINCT batch_id FROM ll UNION SELECT DISTINCT batch_id FROM pl) b, ccs c
      WHERE c.batch_id = (SELECT max(batch_id) FROM ccs))) WHERE rn = 1)""",
)

RESTATED_UNIT_COSTS_SQL = f"""
WITH both_versions AS (
  SELECT unit, substr(batch_id, 1, 7) AS month, net AS posted, 0 AS restated FROM ({POSTING_HISTORY_SQL}) WHERE NOT is_balancing
  UNION ALL
  SELECT unit, substr(batch_id, 1, 7), 0, net FROM ({_RESTATED_CTES} SELECT * FROM hist) WHERE NOT is_balancing)
SELECT unit, month, CAST(sum(posted) AS DECIMAL(28,6)) AS posted_net, CAST(sum(restated) AS DECIMAL(28,6)) AS restated_net,
       CAST(sum(restated) - sum(posted) AS DECIMAL(28,6)) AS change
FROM both_versions GROUP BY 1, 2"""


def _traced(feed: str, lines: str, code: str, accounts: str, fields: str, keys: str, prepaid: str) -> str:
    """Posting lines of a feed with the landed lines they sum."""
    return f"""
  SELECT n.batch_id, '{feed}' AS feed, n.invoice_no, CAST(n.line_no AS INTEGER) AS line_no, l.row_no, a.copies,
         CAST(coalesce(l.amount, 0) * a.copies AS DECIMAL(28,2)) AS amount, CAST(coalesce(l.vat, 0) * a.copies AS DECIMAL(28,2)) AS vat, l.vat_code
  FROM {lines} l
  JOIN (SELECT charge_code, {fields}, count(*) AS copies FROM {accounts} GROUP BY ALL) a ON a.charge_code = {code}
  JOIN {feed}_num n USING ({keys}, {fields})
  WHERE {prepaid}"""


_ACCOUNT_FIELDS = "account, account_name, process, process_name, account_text"
POSTING_AUDIT_TRAIL_SQL = f"""{_HISTORY_CTES},
traced AS ({_traced(
    "lease", "llu", STRIP.format(col="l.charge_code"), "la", _ACCOUNT_FIELDS, "batch_id, invoice_no, unit, vat_code, customer_no",
    "n.prepaid = coalesce(substr(l.period, 1, 6) = strftime(l.d + INTERVAL 1 MONTH, '%Y%m'), false)")}
  UNION ALL {_traced(
    "pass_on", "plu", "l.charge_code", "pass_on_accounts", "charge_desc, " + _ACCOUNT_FIELDS,
    "batch_id, invoice_no, unit, vat_code, customer_no", "true")})
SELECT * EXCLUDE (vat_code),
       CAST(amount AS DECIMAL(28,6))
         - CAST(CASE vat_code WHEN 2 THEN vat * 4 WHEN 4 THEN vat / 0.12 ELSE amount END AS DECIMAL(28,6)) AS difference
FROM traced"""

POSTING_RUN_VERSIONS_SQL = f"""
WITH unmapped AS (WITH {_EVERY} SELECT DISTINCT batch_id FROM failed),
runs AS (
  SELECT batch_id, u.batch_id IS NULL AS good
  FROM (SELECT batch_id FROM lease_lines UNION SELECT batch_id FROM pass_on_lines) LEFT JOIN unmapped u USING (batch_id)),
numbered AS (
  SELECT batch_id, CASE WHEN good THEN CAST(sum(good::INTEGER) OVER w AS INTEGER) END AS version,
         max(CASE WHEN good THEN batch_id END) OVER w AS current_batch
  FROM runs WINDOW w AS (ORDER BY batch_id))
SELECT batch_id, version, current_batch, count(DISTINCT (feed, invoice_no)) FILTER (feed IS NOT NULL) AS invoices, count(feed) AS lines,
       CAST(coalesce(sum(net), 0) AS DECIMAL(28,6)) AS net, CAST(coalesce(sum(tax), 0) AS DECIMAL(28,2)) AS tax
FROM numbered LEFT JOIN (
  SELECT * FROM ({POSTING_HISTORY_SQL}) WHERE batch_id NOT IN (SELECT batch_id FROM unmapped)) p USING (batch_id)
GROUP BY ALL"""
