"""Cross-check SQL (DuckDB) stating what merging a run's aggregates into stored ones returns."""

from mailpulse.operators.classify_sql import DAILY_SELECT, classified

_SECOND_HALF_2025 = classified() + """
, c2 AS (SELECT * FROM c WHERE day BETWEEN DATE '2025-06-01' AND DATE '2025-12-31')
"""

_MEASURES = ("total_rows, with_email, valid_emails, invalid_emails, duplicates_extra_rows, "
             "unique_valid_emails, sendable_emails, total_opens, total_clicks")

_NEW_DAILY = _SECOND_HALF_2025 + ", new AS (" + DAILY_SELECT.replace("FROM c ", "FROM c2 ") + ")\n"

UPSERT_DAILY = _NEW_DAILY + f"""
SELECT metric_date, {_MEASURES} FROM new
UNION ALL
SELECT metric_date, {_MEASURES} FROM stored_daily s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.metric_date = s.metric_date)
"""

UPSERT_DOMAINS = _SECOND_HALF_2025 + """
, new AS (SELECT day AS metric_date, domain, count(*)::BIGINT AS cnt FROM c2 WHERE valid GROUP BY 1, 2)
SELECT metric_date, domain, cnt FROM new
UNION ALL
SELECT metric_date, domain, cnt FROM stored_domains s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.metric_date = s.metric_date AND n.domain = s.domain)
"""

UPSERT_EMAIL_HISTORY = _SECOND_HALF_2025 + """
, new AS (SELECT key AS email, count(*)::BIGINT AS occurrences, min(day) AS first_seen,
                 max(day) AS last_seen FROM c2 WHERE valid GROUP BY key)
SELECT coalesce(n.email, s.email) AS email,
       coalesce(n.occurrences, s.occurrences)::BIGINT AS occurrences,
       CASE WHEN s.first_seen IS NULL THEN n.first_seen WHEN n.first_seen IS NULL THEN s.first_seen
            ELSE least(s.first_seen, n.first_seen) END AS first_seen,
       CASE WHEN s.last_seen IS NULL THEN n.last_seen WHEN n.last_seen IS NULL THEN s.last_seen
            ELSE greatest(s.last_seen, n.last_seen) END AS last_seen
FROM stored_history s FULL OUTER JOIN new n ON s.email = n.email
"""

STAMP_AUDIT = _NEW_DAILY + f"""
, merged AS (
  SELECT metric_date, {_MEASURES} FROM new
  UNION ALL
  SELECT metric_date, {_MEASURES} FROM stored_daily s
  WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.metric_date = s.metric_date)
)
SELECT m.*,
       CASE WHEN s.metric_date IS NULL THEN TIMESTAMP '2026-01-15 00:00:00' ELSE s.created_at END
         AS created_at,
       CASE WHEN s.metric_date IS NULL
              OR m.total_rows IS DISTINCT FROM s.total_rows
              OR m.with_email IS DISTINCT FROM s.with_email
              OR m.valid_emails IS DISTINCT FROM s.valid_emails
              OR m.invalid_emails IS DISTINCT FROM s.invalid_emails
              OR m.duplicates_extra_rows IS DISTINCT FROM s.duplicates_extra_rows
              OR m.unique_valid_emails IS DISTINCT FROM s.unique_valid_emails
              OR m.sendable_emails IS DISTINCT FROM s.sendable_emails
              OR m.total_opens IS DISTINCT FROM s.total_opens
              OR m.total_clicks IS DISTINCT FROM s.total_clicks
            THEN TIMESTAMP '2026-01-15 00:00:00' ELSE s.updated_at END AS updated_at
FROM merged m LEFT JOIN stored_daily s ON m.metric_date = s.metric_date
"""
