"""Cross-check SQL (DuckDB) stating what the end-to-end jobs return."""

from mailpulse.operators.classify_sql import DAILY_SELECT, classified
from mailpulse.operators.metrics_sql import METRICS_DAILY
from mailpulse.operators.reports_sql import _BDR_H1_2025

FULL_REBUILD_DAILY = METRICS_DAILY

WRITTEN_TABLE_ROWS = classified() + """
SELECT 'metrics_daily' AS table_name, count(DISTINCT day)::BIGINT AS rows FROM c WHERE day IS NOT NULL
UNION ALL
SELECT 'metrics_top_domains_daily', count(*)::BIGINT
FROM (SELECT DISTINCT day, domain FROM c WHERE day IS NOT NULL AND valid)
UNION ALL
SELECT 'metrics_repeated_emails', count(DISTINCT key)::BIGINT FROM c WHERE day IS NOT NULL
"""

DETAIL_EXPORT = """
SELECT Email, agency, Destination, condactivacion, Localizador,
       CAST(Fecha_de_creacion AS DATE) AS Fecha_de_creacion,
       year(Fecha_de_creacion)::INTEGER AS year, month(Fecha_de_creacion)::INTEGER AS month
FROM contact_rows WHERE Fecha_de_creacion IS NOT NULL
"""

DETAIL_NOV15_TO_FEB10 = DETAIL_EXPORT + """
  AND CAST(Fecha_de_creacion AS DATE) BETWEEN DATE '2024-11-15' AND DATE '2025-02-10'
"""

_MEASURES = ("metric_date, total_rows, with_email, valid_emails, invalid_emails, "
             "duplicates_extra_rows, unique_valid_emails, sendable_emails, total_opens, total_clicks")

REFRESHED_DAILY_Q4_2025 = classified() + f"""
, c2 AS (SELECT * FROM c WHERE day BETWEEN DATE '2025-10-01' AND DATE '2025-12-31')
, new AS ({DAILY_SELECT.replace("FROM c ", "FROM c2 ")})
SELECT * FROM new
UNION ALL
SELECT {_MEASURES} FROM stored_daily
WHERE metric_date NOT BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
"""

UPSERTED_DAILY_Q4_2025_AS_TEXT = classified(email_expr="coalesce(Email, 'None')") + f"""
, c2 AS (SELECT * FROM c WHERE Fecha_de_creacion >= TIMESTAMP '2025-10-01 00:00:00'
                           AND Fecha_de_creacion <= TIMESTAMP '2025-12-31 00:00:00')
, new AS ({DAILY_SELECT.replace("FROM c ", "FROM c2 ")})
SELECT * FROM new
UNION ALL
SELECT {_MEASURES} FROM stored_daily s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.metric_date = s.metric_date)
"""

REPLAYED_DAILY = classified() + f"""
, runs AS (SELECT * FROM refresh_runs WHERE finished_at IS NOT NULL)
, days AS (SELECT DISTINCT day FROM c WHERE day IS NOT NULL)
, cover AS (
  SELECT d.day, r.run_id, r.started_at,
         row_number() OVER (PARTITION BY d.day ORDER BY r.started_at DESC, r.run_id DESC) AS rn
  FROM days d JOIN runs r
    ON r.mode = 'full_rebuild'
    OR (r.mode = 'range' AND d.day >= coalesce(r.range_start, d.day)
                         AND d.day <= coalesce(r.range_end, d.day))
)
, last AS (SELECT day, run_id, started_at FROM cover WHERE rn = 1)
, v AS (SELECT c.* FROM c JOIN last l ON c.day = l.day WHERE c.loaded_at <= l.started_at)
, d AS ({DAILY_SELECT.replace("FROM c ", "FROM v ")})
SELECT d.*, l.run_id FROM d JOIN last l ON d.metric_date = l.day
"""

SAVED_REQUEST_KPIS = classified() + """
SELECT r.request_id,
       count(c.present)::BIGINT AS total,
       count(*) FILTER (c.present)::BIGINT AS with_email,
       count(*) FILTER (c.valid)::BIGINT AS valid,
       count(*) FILTER (c.valid)::BIGINT AS sendable,
       count(DISTINCT c.key)::BIGINT AS unique_sendable
FROM report_requests r LEFT JOIN c
  ON ((r.start_date IS NULL AND r.end_date IS NULL)
      OR (c.day IS NOT NULL AND (r.start_date IS NULL OR c.day >= r.start_date)
                            AND (r.end_date IS NULL OR c.day <= r.end_date)))
 AND (coalesce(trim(r.agency_pattern), '') = '' OR regexp_matches(c.agency, r.agency_pattern, 'i'))
 AND (coalesce(trim(r.destination_pattern), '') = ''
      OR regexp_matches(c.Destination, r.destination_pattern, 'i'))
 AND (coalesce(trim(r.condition_pattern), '') = ''
      OR regexp_matches(c.condactivacion, r.condition_pattern, 'i'))
 AND (coalesce(trim(r.locator_pattern), '') = ''
      OR regexp_matches(c.Localizador, r.locator_pattern, 'i'))
GROUP BY r.request_id
"""

RANGE_REPORT_BDR_H1_2025 = _BDR_H1_2025 + """
, t AS (SELECT count(*) AS total, count(*) FILTER (present) AS w, count(*) FILTER (valid) AS v,
               count(DISTINCT key) AS u FROM sel)
, k AS (SELECT key, count(*) AS n FROM sel WHERE valid GROUP BY key)
, dom AS (SELECT domain, count(*) AS n FROM sel WHERE valid GROUP BY domain
          ORDER BY n DESC, domain LIMIT 10)
, dup AS (SELECT key, n FROM k WHERE n > 1 ORDER BY n DESC, key LIMIT 20)
SELECT 'kpi' AS section, 'total' AS item, total::DOUBLE AS value FROM t
UNION ALL SELECT 'kpi', 'with_email', w FROM t
UNION ALL SELECT 'kpi', 'valid', v FROM t
UNION ALL SELECT 'kpi', 'sendable', v FROM t
UNION ALL SELECT 'kpi', 'unique_sendable', u FROM t
UNION ALL SELECT 'funnel', 'total', CASE WHEN total = 0 THEN 0 ELSE 100 END FROM t
UNION ALL SELECT 'funnel', 'with_email', CASE WHEN total = 0 THEN 0 ELSE w * 100.0 / total END FROM t
UNION ALL SELECT 'funnel', 'valid', CASE WHEN w = 0 THEN 0 ELSE v * 100.0 / w END FROM t
UNION ALL SELECT 'funnel', 'unique', CASE WHEN total = 0 THEN 0 ELSE u * 100.0 / total END FROM t
UNION ALL SELECT 'funnel', 'sendable', CASE WHEN total = 0 THEN 0 ELSE v * 100.0 / total END FROM t
UNION ALL SELECT 'reason', 'ok', u FROM t
UNION ALL SELECT 'reason', 'duplicate', v - u FROM t
UNION ALL SELECT 'reason', 'empty', total - w FROM t
UNION ALL SELECT 'reason', 'invalid_format', w - v FROM t
UNION ALL SELECT 'top_domain', domain, n FROM dom
UNION ALL SELECT 'top_duplicate', key, n FROM dup
"""

HISTORY_REPORT = """
SELECT 'total' AS section, 'total_rows' AS item, coalesce(sum(total_rows), 0)::DOUBLE AS value,
       NULL::DATE AS day_from, NULL::DATE AS day_to FROM stored_daily
UNION ALL SELECT 'total', 'with_email', coalesce(sum(with_email), 0), NULL, NULL FROM stored_daily
UNION ALL SELECT 'total', 'valid_emails', coalesce(sum(valid_emails), 0), NULL, NULL FROM stored_daily
UNION ALL SELECT 'total', 'sendable_emails', coalesce(sum(sendable_emails), 0), NULL, NULL FROM stored_daily
UNION ALL SELECT 'total', 'unique_valid_emails', coalesce(sum(unique_valid_emails), 0), NULL, NULL
  FROM stored_daily
UNION ALL SELECT 'bounds', 'range', NULL, min(metric_date), max(metric_date) FROM stored_daily
UNION ALL SELECT 'series', m.variable, m.value, m.metric_date, NULL FROM (
""" + "\n  UNION ALL\n".join(
    f"  SELECT metric_date, '{m}' AS variable, {m}::DOUBLE AS value FROM stored_daily"
    for m in ["total_rows", "with_email", "valid_emails", "invalid_emails", "duplicates_extra_rows",
              "unique_valid_emails", "sendable_emails", "total_opens", "total_clicks"]
) + """
) m
UNION ALL SELECT 'top_domain', domain, cnt, NULL, NULL FROM (
  SELECT domain, sum(cnt) AS cnt FROM stored_domains GROUP BY domain ORDER BY cnt DESC, domain LIMIT 10)
UNION ALL SELECT 'history', email, occurrences, first_seen, last_seen FROM (
  SELECT * FROM stored_history ORDER BY occurrences DESC, email LIMIT 10)
"""

STALE_DAYS_REFRESHED = classified() + f"""
, pending AS (
  SELECT day, count(*) AS pending_rows FROM c
  WHERE day IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM refresh_runs r WHERE r.finished_at IS NOT NULL AND r.started_at >= c.loaded_at
      AND (r.mode = 'full_rebuild' OR (r.mode = 'range' AND c.day >= coalesce(r.range_start, c.day)
                                                        AND c.day <= coalesce(r.range_end, c.day))))
  GROUP BY day)
, c2 AS (SELECT * FROM c WHERE day IN (SELECT day FROM pending))
, new AS ({DAILY_SELECT.replace("FROM c ", "FROM c2 ")})
SELECT new.*, pending_rows FROM new JOIN pending ON day = metric_date
UNION ALL
SELECT {_MEASURES}, 0 FROM stored_daily WHERE metric_date NOT IN (SELECT day FROM pending)
"""

REFRESHED_DAILY_MARCH_TO_SEPTEMBER_2025 = classified() + f"""
, c2 AS (SELECT * FROM c WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-09-30')
, new AS ({DAILY_SELECT.replace("FROM c ", "FROM c2 ")})
SELECT * FROM new
UNION ALL
SELECT {_MEASURES} FROM stored_daily WHERE metric_date NOT BETWEEN DATE '2025-03-01' AND DATE '2025-09-30'
"""

HISTORY_AFTER_Q3_REFRESH = classified() + """
SELECT key AS email, count(*) AS occurrences, min(day) AS first_seen, max(day) AS last_seen
FROM c WHERE valid AND day IS NOT NULL
  AND (day BETWEEN DATE '2025-07-01' AND DATE '2025-09-30' OR loaded_at < TIMESTAMP '2025-10-01 00:00:00')
GROUP BY key
"""

CHANGED_DOMAIN_DAYS = classified() + """
, v AS (SELECT day, domain, loaded_at, day BETWEEN DATE '2025-09-01' AND DATE '2025-12-31' AS inside
        FROM c WHERE valid AND day IS NOT NULL)
, before AS (SELECT day, domain, count(*) AS cnt FROM v WHERE loaded_at < TIMESTAMP '2025-11-01 00:00:00' GROUP BY ALL)
, after AS (SELECT day, domain, count(*) AS cnt FROM v WHERE inside OR loaded_at < TIMESTAMP '2025-11-01 00:00:00' GROUP BY ALL)
, changed AS (SELECT DISTINCT day FROM after FULL JOIN before USING (day, domain) WHERE after.cnt IS DISTINCT FROM before.cnt)
SELECT day AS metric_date,
       CASE WHEN day NOT IN (SELECT day FROM before) THEN 'added' WHEN day IN (SELECT day FROM changed) THEN 'rewritten'
            ELSE 'kept' END AS status,
       count(*) AS domains, sum(cnt) AS valid_rows
FROM after GROUP BY day
"""

METRIC_TABLE_COLUMNS = """
WITH described (table_name, columns) AS (VALUES
  ('metrics_daily', 'metric_date date key,total_rows bigint,with_email bigint,valid_emails bigint,invalid_emails bigint,'
   'duplicates_extra_rows bigint,unique_valid_emails bigint,sendable_emails bigint,total_opens bigint,total_clicks bigint,'
   'created_at timestamp,updated_at timestamp'),
  ('metrics_top_domains_daily', 'metric_date date key,domain string key,cnt bigint'),
  ('metrics_repeated_emails', 'email string key,occurrences bigint,first_seen date,last_seen date,updated_at timestamp'))
, listed AS (SELECT table_name, unnest(string_split(columns, ',')) AS col, generate_subscripts(string_split(columns, ','), 1) AS position
             FROM described)
SELECT table_name, split_part(col, ' ', 1) AS column_name, position::INT AS position, split_part(col, ' ', 2) AS data_type,
       split_part(col, ' ', 3) = 'key' AS in_key,
       CASE table_name WHEN 'metrics_repeated_emails' THEN (SELECT count(*) FROM stored_history) ELSE 0 END AS table_rows
FROM listed
"""
