"""Cross-check SQL (DuckDB) stating what the quality watch and the audit of stored tables return."""

from mailpulse.operators.classify_sql import DAILY_SELECT, classified

AGENCY_QUALITY_DROPS = classified() + """
, w AS (SELECT agency, date_trunc('week', day)::DATE AS week, count(*) AS total_rows, count(*) FILTER (valid) AS valid_rows
        FROM c WHERE day IS NOT NULL GROUP BY ALL)
, b AS (
  SELECT w.*, (sum(p.valid_rows) + 1) / (sum(p.total_rows) + 2)::DOUBLE AS base_share
  FROM w LEFT JOIN w p ON p.agency IS NOT DISTINCT FROM w.agency AND p.week < w.week AND p.week >= w.week - 56
  GROUP BY ALL)
, z AS (SELECT *, valid_rows / total_rows AS valid_share,
               (valid_rows / total_rows - base_share) / sqrt(base_share * (1 - base_share) / total_rows) AS z FROM b)
SELECT agency, week, total_rows, valid_rows, valid_share, base_share, z, coalesce(z <= -3, false) AS dropped FROM z
"""

_MEASURES = ["total_rows", "with_email", "valid_emails", "invalid_emails", "duplicates_extra_rows",
             "unique_valid_emails", "sendable_emails"]
_STATUS = "CASE WHEN s.stored IS NULL THEN 'missing' WHEN n.source IS NULL THEN 'extra' ELSE 'changed' END"

STORED_TABLE_DIFFERENCES = classified() + f"""
, daily AS ({DAILY_SELECT})
, domains AS (SELECT day AS metric_date, domain, count(*) AS cnt FROM c WHERE valid AND day IS NOT NULL GROUP BY ALL)
, history AS (SELECT key AS email, count(*) AS occurrences, min(day) AS first_seen, max(day) AS last_seen
              FROM c WHERE valid AND day IS NOT NULL GROUP BY key)
SELECT 'stored_daily' AS table_name, metric_date, NULL::VARCHAR AS name, {_STATUS} AS status,
       s.total_rows AS stored_rows, n.total_rows AS source_rows
FROM (SELECT *, 1 AS stored FROM stored_daily) s FULL JOIN (SELECT *, 1 AS source FROM daily) n USING (metric_date)
WHERE stored IS NULL OR source IS NULL OR {" OR ".join(f"s.{m} IS DISTINCT FROM n.{m}" for m in _MEASURES)}
   OR s.total_opens IS NULL OR abs(s.total_opens - n.total_opens) > 1e-9 * n.total_opens
   OR s.total_clicks IS NULL OR abs(s.total_clicks - n.total_clicks) > 1e-9 * n.total_clicks
UNION ALL
SELECT 'stored_domains', metric_date, domain, {_STATUS}, s.cnt, n.cnt
FROM (SELECT *, 1 AS stored FROM stored_domains) s FULL JOIN (SELECT *, 1 AS source FROM domains) n USING (metric_date, domain)
WHERE s.cnt IS DISTINCT FROM n.cnt
UNION ALL
SELECT 'stored_history', NULL, email, {_STATUS}, s.occurrences, n.occurrences
FROM (SELECT *, 1 AS stored FROM stored_history) s FULL JOIN (SELECT *, 1 AS source FROM history) n USING (email)
WHERE s.occurrences IS DISTINCT FROM n.occurrences OR s.first_seen IS DISTINCT FROM n.first_seen
   OR s.last_seen IS DISTINCT FROM n.last_seen
"""
