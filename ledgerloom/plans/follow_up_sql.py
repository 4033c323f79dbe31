"""Reference SQL (DuckDB dialect) for late postings and for corrections of double ones."""

from ledgerloom.plans.history_sql import _EVERY, POSTING_HISTORY_SQL
from ledgerloom.plans.monthly_sql import STRIP


def _history_of(lease: str, pass_on: str) -> str:
    """The year of postings from other lines."""
    return POSTING_HISTORY_SQL.replace("SELECT DISTINCT * FROM lease_lines", f"SELECT * FROM {lease}").replace(
        "SELECT DISTINCT * FROM pass_on_lines", f"SELECT * FROM {pass_on}"
    )


def _moved(lines: str, feed: str) -> str:
    later = "SELECT min(m.batch_id) FROM ccm m WHERE m.unit IS NOT NULL AND m.batch_id > l.batch_id AND m.cost_center IS NOT DISTINCT FROM l.cost_center"
    return f"""
  SELECT * EXCLUDE (unit, d, next_batch) REPLACE (row_number() OVER () AS row_no, next_batch AS batch_id) FROM (
    SELECT l.*, ({later}) AS next_batch FROM {lines} l
    WHERE unit IS NULL AND batch_id NOT IN (SELECT batch_id FROM failed WHERE feed = '{feed}'))
  WHERE next_batch IS NOT NULL"""


CATCH_UP_POSTINGS_SQL = f"""
WITH moved_lease AS (WITH {_EVERY} {_moved("llu", "lease")}),
moved_pass_on AS (WITH {_EVERY} {_moved("plu", "pass_on")})
SELECT * FROM ({_history_of("moved_lease", "moved_pass_on")})"""



def _waiting(lines: str, feed: str) -> str:
    later = "SELECT 1 FROM ccm m WHERE m.unit IS NOT NULL AND m.batch_id > l.batch_id AND m.cost_center IS NOT DISTINCT FROM l.cost_center"
    return f"""
  SELECT '{feed}' AS feed, batch_id, cost_center, amount FROM {lines} l
  WHERE unit IS NULL AND batch_id NOT IN (SELECT batch_id FROM failed WHERE feed = '{feed}') AND NOT EXISTS ({later})"""


LATE_LINE_REGISTER_SQL = f"""
WITH {_EVERY},
places AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS place
  FROM (SELECT batch_id FROM lease_lines UNION SELECT batch_id FROM pass_on_lines UNION SELECT batch_id FROM cost_center_source)),
waiting AS ({_waiting("llu", "lease")} UNION ALL {_waiting("plu", "pass_on")})
SELECT feed, cost_center, count(*) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
       min(batch_id) AS first_batch, (SELECT max(place) FROM places) - min(place) AS workbooks_since
FROM waiting JOIN places USING (batch_id) GROUP BY feed, cost_center"""

_FILLED = "unit IS NOT NULL AND invoice_no IS NOT NULL AND charge_code IS NOT NULL AND vat_code IS NOT NULL AND customer_no IS NOT NULL"
_COMPLETE = "a.account IS NOT NULL AND a.account_name IS NOT NULL AND a.process IS NOT NULL AND a.process_name IS NOT NULL AND a.account_text IS NOT NULL"


def _once(lines: str, feed: str, content: str, mapped: str) -> str:
    return f"""
  SELECT * EXCLUDE (unit, d, reached, first_batch) FROM (
    SELECT *, min(CASE WHEN reached THEN batch_id END) OVER (PARTITION BY {content}) AS first_batch FROM (
      SELECT *, {_FILLED} AND EXISTS ({mapped}) AND batch_id NOT IN (SELECT batch_id FROM failed WHERE feed = '{feed}') AS reached
      FROM {lines} l))
  WHERE NOT reached OR first_batch = batch_id"""


_LEASE_ONCE = _once(
    "llu",
    "lease",
    "invoice_no, vehicle, charge_code, period, amount, vat, vat_code, customer_no",
    f"SELECT 1 FROM la a WHERE a.charge_code = {STRIP.format(col='l.charge_code')} AND {_COMPLETE}",
)
_PASS_ON_ONCE = _once(
    "plu",
    "pass_on",
    "invoice_no, vehicle, charge_code, amount, vat, vat_code, customer_no",
    f"SELECT 1 FROM pass_on_accounts a WHERE a.charge_code = l.charge_code AND a.charge_desc IS NOT NULL AND {_COMPLETE}",
)

DOUBLE_POSTING_CORRECTIONS_SQL = f"""
WITH lease_once AS (WITH {_EVERY} {_LEASE_ONCE}),
pass_on_once AS (WITH {_EVERY} {_PASS_ON_ONCE}),
signed AS (
  SELECT * REPLACE (-net AS net, -tax AS tax, -gross AS gross) FROM ({POSTING_HISTORY_SQL})
  UNION ALL
  SELECT * FROM ({_history_of("lease_once", "pass_on_once")}))
SELECT batch_id, feed, invoice_no, segment, account, process, unit, tax_code, accrual_start,
       CAST(sum(net) AS DECIMAL(28,6)) AS net, CAST(sum(tax) AS DECIMAL(28,2)) AS tax, CAST(sum(gross) AS DECIMAL(28,6)) AS gross
FROM signed GROUP BY ALL HAVING sum(net) <> 0 OR sum(tax) <> 0 OR sum(gross) <> 0"""
