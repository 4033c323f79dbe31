"""Reference SQL (DuckDB dialect) for the final result of the streaming jobs."""

from ledgerloom.plans.history_sql import POSTING_HISTORY_SQL
from ledgerloom.plans.monthly_sql import STRIP, _WHITESPACE

# Streamed postings end equal to the year of postings.
STREAMING_POSTINGS_SQL = POSTING_HISTORY_SQL

STREAMING_UNMAPPED_CODES_SQL = f"""WITH ws AS (SELECT {_WHITESPACE} AS s),
ll AS (SELECT DISTINCT * FROM lease_lines),
pl AS (SELECT DISTINCT * FROM pass_on_lines),
lk AS (SELECT DISTINCT {STRIP.format(col="charge_code")} AS code FROM lease_accounts),
u AS (
  SELECT 'lease' AS feed, {STRIP.format(col="charge_code")} AS code, batch_id, amount FROM ll
  WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.code IS NOT DISTINCT FROM {STRIP.format(col="ll.charge_code")})
  UNION ALL
  SELECT 'pass_on', CAST(charge_code AS VARCHAR), batch_id, amount FROM pl
  WHERE NOT EXISTS (SELECT 1 FROM pass_on_accounts a WHERE a.charge_code IS NOT DISTINCT FROM pl.charge_code))
SELECT feed, code, min(batch_id) AS first_batch, count(*) AS lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM u GROUP BY 1, 2"""
