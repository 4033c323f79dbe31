"""Reference SQL (DuckDB dialect) for the audits over every landed workbook."""

from ledgerloom.plans.monthly_sql import STRIP, _WHITESPACE

_WS = f"ws AS (SELECT {_WHITESPACE} AS s)"
_DISTINCT = f"""{_WS},
ll AS (SELECT DISTINCT * FROM lease_lines),
pl AS (SELECT DISTINCT * FROM pass_on_lines),
ccs AS (SELECT DISTINCT * FROM cost_center_source)"""
_STRIPPED = STRIP.format(col="charge_code")
_VKEY = "upper(regexp_replace(vehicle, '[' || (SELECT s FROM ws) || ']', '', 'g'))"
_VALID_PERIOD = "regexp_matches(coalesce(period, ''), '^[0-9]{4}(0[1-9]|1[0-2])')"

NORMALIZED_LEASE_LINES_SQL = f"""WITH {_WS}
SELECT batch_id, row_no, cost_center, vehicle, invoice_no, {_STRIPPED} AS charge_code, period,
       amount, vat, amount_incl_vat, vat_code, customer_no
FROM lease_lines"""

NORMALIZED_PASS_ON_LINES_SQL = "SELECT * FROM pass_on_lines"

LANDED_ROW_REPEATS_SQL = """
SELECT table_name, batch_id, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
  SELECT 'lease_lines' AS table_name, batch_id, count(*) AS rows, count(DISTINCT row_no) AS distinct_rows
  FROM lease_lines GROUP BY batch_id
  UNION ALL
  SELECT 'pass_on_lines', batch_id, count(*), count(DISTINCT row_no) FROM pass_on_lines GROUP BY batch_id
  UNION ALL
  SELECT 'cost_center_source', batch_id, count(*), count(DISTINCT row_no) FROM cost_center_source GROUP BY batch_id)"""

RESENT_INVOICE_LINES_SQL = f"""WITH {_DISTINCT},
firsts AS (
  SELECT l.batch_id, l.row_no, l.invoice_no, l.amount,
         (SELECT min(e.batch_id) FROM ll e
          WHERE e.batch_id < l.batch_id
            AND e.invoice_no IS NOT DISTINCT FROM l.invoice_no AND e.vehicle IS NOT DISTINCT FROM l.vehicle
            AND e.charge_code IS NOT DISTINCT FROM l.charge_code AND e.period IS NOT DISTINCT FROM l.period
            AND e.amount IS NOT DISTINCT FROM l.amount AND e.vat IS NOT DISTINCT FROM l.vat
            AND e.vat_code IS NOT DISTINCT FROM l.vat_code
            AND e.customer_no IS NOT DISTINCT FROM l.customer_no) AS first_batch
  FROM ll l)
SELECT batch_id, row_no, invoice_no, first_batch, amount FROM firsts WHERE first_batch IS NOT NULL"""

INVOICE_BATCH_SPREAD_SQL = f"""WITH {_DISTINCT},
both_ AS (SELECT 'lease' AS feed, invoice_no, batch_id FROM ll
          UNION ALL SELECT 'pass_on', invoice_no, batch_id FROM pl)
SELECT feed, invoice_no, count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch,
       max(batch_id) AS last_batch, count(*) AS lines
FROM both_ WHERE invoice_no IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT batch_id) >= 2"""

LATE_BILLED_LINES_SQL = f"""WITH {_DISTINCT},
m AS (
  SELECT batch_id, amount,
         (CAST(substr(batch_id, 1, 4) AS INTEGER) * 12 + CAST(substr(batch_id, 6, 2) AS INTEGER))
         - (CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 5, 2) AS INTEGER)) AS months_late
  FROM ll WHERE {_VALID_PERIOD})
SELECT batch_id, CAST(months_late AS INTEGER) AS months_late, count(*) AS lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM m WHERE months_late >= 2 GROUP BY 1, 2"""

PERIOD_FORMAT_ISSUES_SQL = f"""WITH {_DISTINCT}
SELECT batch_id, period, count(*) AS lines FROM ll WHERE NOT {_VALID_PERIOD} GROUP BY 1, 2"""

PREPAID_LEASE_LINES_SQL = f"""WITH {_DISTINCT},
d AS (SELECT *, make_date(CAST(substr(batch_id, 1, 4) AS INTEGER), CAST(substr(batch_id, 6, 2) AS INTEGER), 15)
                + INTERVAL 1 MONTH AS nxt FROM ll)
SELECT batch_id, row_no, invoice_no, {_STRIPPED} AS code, period, amount,
       strftime(nxt, '%m.%m.%Y') AS accrual_start
FROM d WHERE substr(period, 1, 6) = strftime(nxt, '%Y%m')"""

AMOUNT_VAT_MISMATCHES_SQL = f"""WITH {_DISTINCT}
SELECT batch_id, row_no, 'incl_vat' AS kind, CAST(amount + vat AS DECIMAL(28,2)) AS expected,
       CAST(amount_incl_vat AS DECIMAL(28,2)) AS actual
FROM ll WHERE amount IS NOT NULL AND vat IS NOT NULL AND amount_incl_vat IS NOT NULL
  AND amount_incl_vat <> amount + vat
UNION ALL
SELECT batch_id, row_no, 'vat_rate', e, CAST(vat AS DECIMAL(28,2)) FROM (
  SELECT *, CAST(round(amount * CASE vat_code WHEN 2 THEN 0.25 ELSE 0.12 END, 2) AS DECIMAL(28,2)) AS e
  FROM ll WHERE vat_code IN (2, 4) AND amount IS NOT NULL AND vat IS NOT NULL)
WHERE abs(vat - e) > 0.01"""

VAT_CODE_SUMMARY_SQL = f"""WITH {_DISTINCT},
both_ AS (SELECT 'lease' AS feed, batch_id, vat_code, amount, vat FROM ll
          UNION ALL SELECT 'pass_on', batch_id, vat_code, amount, vat FROM pl),
s AS (SELECT feed, batch_id, vat_code, count(*) AS lines,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
             CAST(coalesce(sum(vat), 0) AS DECIMAL(28,2)) AS vat
      FROM both_ GROUP BY 1, 2, 3)
SELECT *, CAST(CASE WHEN vat_code = 2 THEN vat * 4 WHEN vat_code = 4 THEN vat / 0.12 ELSE amount END
               AS DECIMAL(28,6)) AS derived_net,
       CAST(CASE WHEN vat_code = 2 THEN 1 WHEN vat_code = 4 THEN 13 ELSE 0 END AS INTEGER) AS tax_code
FROM s"""

ZERO_VAT_TAXED_LINES_SQL = f"""WITH {_DISTINCT},
both_ AS (SELECT 'lease' AS feed, batch_id, invoice_no, vat_code, vat, amount FROM ll
          UNION ALL SELECT 'pass_on', batch_id, invoice_no, vat_code, vat, amount FROM pl)
SELECT feed, batch_id, invoice_no, count(*) AS lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM both_ WHERE vat_code IN (2, 4) AND vat = 0 GROUP BY 1, 2, 3"""

MIXED_CUSTOMER_INVOICES_SQL = f"""WITH {_DISTINCT},
both_ AS (SELECT 'lease' AS feed, batch_id, invoice_no, customer_no FROM ll
          UNION ALL SELECT 'pass_on', batch_id, invoice_no, customer_no FROM pl)
SELECT feed, batch_id, invoice_no, list_sort(list(DISTINCT customer_no)) AS customers,
       count(*) AS lines
FROM both_ WHERE invoice_no IS NOT NULL AND customer_no IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT customer_no) >= 2"""

MAPPING_FANOUT_CODES_SQL = f"""WITH {_WS},
k AS (SELECT 'lease' AS feed, {_STRIPPED} AS code FROM lease_accounts
      UNION ALL SELECT 'pass_on', CAST(charge_code AS VARCHAR) FROM pass_on_accounts)
SELECT feed, code, count(*) AS copies FROM k GROUP BY 1, 2 HAVING count(*) >= 2"""

UNMAPPED_LEASE_CODES_SQL = f"""WITH {_DISTINCT},
keys AS (SELECT DISTINCT {_STRIPPED} AS code FROM lease_accounts),
c AS (SELECT batch_id, {_STRIPPED} AS code, amount FROM ll)
SELECT batch_id, code, count(*) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM c WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.code IS NOT DISTINCT FROM c.code)
GROUP BY 1, 2"""

UNMAPPED_PASS_ON_CODES_SQL = f"""WITH {_DISTINCT}
SELECT batch_id, charge_code, count(*) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM pl c WHERE NOT EXISTS (SELECT 1 FROM pass_on_accounts k WHERE k.charge_code IS NOT DISTINCT FROM c.charge_code)
GROUP BY 1, 2"""

CHARGE_CODE_USAGE_SQL = f"""WITH {_DISTINCT},
lk AS (SELECT DISTINCT {_STRIPPED} AS code FROM lease_accounts),
pk AS (SELECT DISTINCT CAST(charge_code AS VARCHAR) AS code FROM pass_on_accounts),
lu AS (SELECT {_STRIPPED} AS code, count(*) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
              min(batch_id) AS first_batch, max(batch_id) AS last_batch FROM ll GROUP BY 1),
pu AS (SELECT CAST(charge_code AS VARCHAR) AS code, count(*) AS lines,
              CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
              min(batch_id) AS first_batch, max(batch_id) AS last_batch FROM pl GROUP BY 1)
SELECT 'lease' AS feed, code, lines, amount, first_batch, last_batch,
       EXISTS (SELECT 1 FROM lk WHERE lk.code IS NOT DISTINCT FROM lu.code) AS mapped FROM lu
UNION ALL
SELECT 'pass_on', code, lines, amount, first_batch, last_batch,
       EXISTS (SELECT 1 FROM pk WHERE pk.code IS NOT DISTINCT FROM pu.code) FROM pu"""

COST_CENTER_CONFLICTS_SQL = f"""WITH {_DISTINCT},
f AS (SELECT batch_id, cost_center, unit,
             row_number() OVER (PARTITION BY batch_id, cost_center ORDER BY row_no) AS rn FROM ccs)
SELECT batch_id, cost_center, count(*) AS rows, count(DISTINCT unit) AS units,
       max(unit) FILTER (WHERE rn = 1) AS first_unit
FROM f GROUP BY 1, 2 HAVING count(*) >= 2"""

_MAPS = f"""{_DISTINCT},
ccm AS (
  SELECT batch_id, cost_center, unit FROM (
    SELECT batch_id, cost_center, unit,
           row_number() OVER (PARTITION BY batch_id, cost_center ORDER BY row_no) AS rn
    FROM ccs) WHERE rn = 1)"""

UNMAPPED_COST_CENTERS_SQL = f"""WITH {_MAPS},
both_ AS (SELECT 'lease' AS feed, batch_id, cost_center, amount FROM ll
          UNION ALL SELECT 'pass_on', batch_id, cost_center, amount FROM pl),
j AS (SELECT b.*, m.unit, m.batch_id IS NOT NULL AS listed FROM both_ b
      LEFT JOIN ccm m ON b.batch_id = m.batch_id AND b.cost_center IS NOT DISTINCT FROM m.cost_center)
SELECT feed, batch_id, cost_center, CASE WHEN listed THEN 'null_unit' ELSE 'not_listed' END AS reason,
       count(*) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM j WHERE unit IS NULL GROUP BY 1, 2, 3, 4"""

COST_CENTER_MAP_HISTORY_SQL = f"""WITH {_MAPS},
pos AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS p FROM (SELECT DISTINCT batch_id FROM ccm)),
x AS (SELECT m.*, pos.p FROM ccm m JOIN pos USING (batch_id)),
s AS (SELECT *, CASE WHEN lag(p) OVER w IS NULL OR lag(p) OVER w <> p - 1
                          OR lag(unit) OVER w IS DISTINCT FROM unit THEN 1 ELSE 0 END AS st
      FROM x WINDOW w AS (PARTITION BY cost_center ORDER BY p)),
r AS (SELECT *, sum(st) OVER (PARTITION BY cost_center ORDER BY p ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT cost_center, min(batch_id) AS valid_from, max(batch_id) AS valid_to, any_value(unit) AS unit,
       max(batch_id) = (SELECT max(batch_id) FROM ccm) AS current
FROM r GROUP BY cost_center, run"""

LINE_VALIDATION_SQL = f"""WITH {_MAPS},
lk AS (SELECT DISTINCT {_STRIPPED} AS code FROM lease_accounts),
llu AS (SELECT l.*, m.unit FROM ll l LEFT JOIN ccm m
        ON l.batch_id = m.batch_id AND l.cost_center IS NOT DISTINCT FROM m.cost_center),
plu AS (SELECT l.*, m.unit FROM pl l LEFT JOIN ccm m
        ON l.batch_id = m.batch_id AND l.cost_center IS NOT DISTINCT FROM m.cost_center),
c AS (
  SELECT 'lease' AS feed, batch_id, row_no, unnest([
    CASE WHEN invoice_no IS NULL THEN 'null_invoice' END,
    CASE WHEN customer_no IS NULL THEN 'null_customer' END,
    CASE WHEN vat_code IS NULL THEN 'null_vat_code' END,
    CASE WHEN amount IS NULL THEN 'null_amount' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM lk WHERE lk.code IS NOT DISTINCT FROM {STRIP.format(col="llu.charge_code")})
         THEN 'unmapped_code' END,
    CASE WHEN unit IS NULL THEN 'no_unit' END,
    CASE WHEN NOT {_VALID_PERIOD} THEN 'bad_period' END]) AS "check"
  FROM llu
  UNION ALL
  SELECT 'pass_on', batch_id, row_no, unnest([
    CASE WHEN invoice_no IS NULL THEN 'null_invoice' END,
    CASE WHEN customer_no IS NULL THEN 'null_customer' END,
    CASE WHEN vat_code IS NULL THEN 'null_vat_code' END,
    CASE WHEN amount IS NULL THEN 'null_amount' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM pass_on_accounts a WHERE a.charge_code IS NOT DISTINCT FROM plu.charge_code)
         THEN 'unmapped_code' END,
    CASE WHEN unit IS NULL THEN 'no_unit' END])
  FROM plu)
SELECT * FROM c WHERE "check" IS NOT NULL"""

VEHICLES_PER_COST_CENTER_SQL = f"""WITH {_DISTINCT},
both_ AS (SELECT 'lease' AS feed, batch_id, cost_center, {_VKEY} AS k FROM ll
          UNION ALL SELECT 'pass_on', batch_id, cost_center, {_VKEY} FROM pl)
SELECT feed, batch_id, cost_center, count(DISTINCT k) AS vehicles, count(*) AS lines
FROM both_ WHERE k IS NOT NULL GROUP BY 1, 2, 3"""

VEHICLE_COSTS_SQL = f"""WITH {_DISTINCT},
both_ AS (SELECT 'lease' AS feed, batch_id, {_VKEY} AS k, amount FROM ll
          UNION ALL SELECT 'pass_on', batch_id, {_VKEY}, amount FROM pl)
SELECT k AS vehicle,
       CAST(coalesce(sum(amount) FILTER (WHERE feed = 'lease'), 0) AS DECIMAL(28,2)) AS lease_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE feed = 'pass_on'), 0) AS DECIMAL(28,2)) AS pass_on_amount,
       count(*) AS lines, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM both_ WHERE k IS NOT NULL GROUP BY 1"""

TOP_VEHICLES_BY_COST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, vehicle) AS INTEGER) AS rank, vehicle, total FROM (
  SELECT vehicle, CAST(lease_amount + pass_on_amount AS DECIMAL(28,2)) AS total FROM ({VEHICLE_COSTS_SQL}))
QUALIFY rank <= 100"""
