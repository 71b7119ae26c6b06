"""Cross-check SQL (DuckDB) stating what the range and all-time reports return."""

from mailpulse.operators.classify_sql import classified

# The report screen's saved request: agencies matching 'bdr', first half of 2025.
_BDR_H1_2025 = classified() + """
, sel AS (
  SELECT * FROM c
  WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND regexp_matches(agency, 'bdr', 'i')
)
"""

# The same request under the legacy rules.
_BDR_H1_2025_AS_TEXT = classified(email_expr="coalesce(Email, 'None')") + """
, sel AS (
  SELECT * FROM c
  WHERE Fecha_de_creacion >= TIMESTAMP '2025-01-01 00:00:00'
    AND Fecha_de_creacion <= TIMESTAMP '2025-06-30 00:00:00'
    AND regexp_matches(coalesce(agency, 'None'), 'bdr', 'i')
)
"""

_KPIS = """
SELECT count(*)::BIGINT AS total, count(*) FILTER (present)::BIGINT AS with_email,
       count(*) FILTER (valid)::BIGINT AS valid, count(*) FILTER (valid)::BIGINT AS sendable,
       count(DISTINCT key)::BIGINT AS unique_sendable
FROM sel
"""

RANGE_KPIS = _BDR_H1_2025 + _KPIS

RANGE_KPIS_AS_TEXT = _BDR_H1_2025_AS_TEXT + _KPIS

RANGE_EMAIL_COUNTS = _BDR_H1_2025 + """
SELECT key AS email, count(*)::BIGINT AS occurrences FROM sel WHERE valid GROUP BY key
"""

DQ_REASONS = _BDR_H1_2025 + """
, t AS (SELECT count(*) AS total, count(*) FILTER (present) AS with_email,
               count(*) FILTER (valid) AS valid, count(DISTINCT key) AS uniq FROM sel)
SELECT 'ok' AS reason, uniq::BIGINT AS count FROM t
UNION ALL SELECT 'duplicate', (valid - uniq)::BIGINT FROM t
UNION ALL SELECT 'empty', (total - with_email)::BIGINT FROM t
UNION ALL SELECT 'invalid_format', (with_email - valid)::BIGINT FROM t
"""

DQ_REASONS_AS_TEXT = _BDR_H1_2025_AS_TEXT + """
, k AS (SELECT key, count(*) AS n FROM sel WHERE key IS NOT NULL GROUP BY key)
, t AS (SELECT count(*) AS total, count(*) FILTER (present) AS with_email,
               count(*) FILTER (valid) AS valid FROM sel)
, r AS (SELECT coalesce(sum(n) FILTER (n > 1), 0) AS repeated, count(*) AS uniq FROM k)
SELECT 'ok' AS reason, valid::BIGINT AS count FROM t
UNION ALL SELECT 'duplicate', (repeated - uniq)::BIGINT FROM r
UNION ALL SELECT 'empty', (total - with_email)::BIGINT FROM t
UNION ALL SELECT 'invalid_format', (with_email - valid)::BIGINT FROM t
"""

FUNNEL_PERCENTAGES = _BDR_H1_2025 + """
, t AS (SELECT count(*)::DOUBLE AS total, count(*) FILTER (present)::DOUBLE AS w,
               count(*) FILTER (valid)::DOUBLE AS v, count(DISTINCT key)::DOUBLE AS u FROM sel)
SELECT 'total' AS stage, CASE WHEN total = 0 THEN 0.0 ELSE 100.0 END AS pct FROM t
UNION ALL SELECT 'with_email', CASE WHEN total = 0 THEN 0.0 ELSE w / total * 100 END FROM t
UNION ALL SELECT 'valid', CASE WHEN w = 0 THEN 0.0 ELSE v / w * 100 END FROM t
UNION ALL SELECT 'unique', CASE WHEN total = 0 THEN 0.0 ELSE u / total * 100 END FROM t
UNION ALL SELECT 'sendable', CASE WHEN total = 0 THEN 0.0 ELSE v / total * 100 END FROM t
"""

TOP_DOMAINS_RANGE = _BDR_H1_2025 + """
SELECT domain, count(*)::BIGINT AS count FROM sel WHERE valid
GROUP BY domain ORDER BY count DESC, domain LIMIT 10
"""

TOP_DOMAINS_RANGE_TYPED = _BDR_H1_2025_AS_TEXT + """
SELECT regexp_extract(clean, '[^@]*$') AS domain, count(*)::BIGINT AS count FROM sel WHERE valid
GROUP BY 1 ORDER BY count DESC, domain LIMIT 10
"""

TOP_DUPLICATE_EMAILS = _BDR_H1_2025 + """
SELECT key AS email, count(*)::BIGINT AS occurrences FROM sel WHERE valid
GROUP BY key HAVING count(*) > 1 ORDER BY occurrences DESC, email LIMIT 20
"""

LOADED_DAILY = """
SELECT metric_date, total_rows, with_email, valid_emails, invalid_emails, duplicates_extra_rows,
       unique_valid_emails, sendable_emails, total_opens, total_clicks
FROM stored_daily
"""

HISTORY_TOTALS = """
SELECT coalesce(sum(total_rows), 0)::BIGINT AS total_rows,
       coalesce(sum(with_email), 0)::BIGINT AS with_email,
       coalesce(sum(valid_emails), 0)::BIGINT AS valid_emails,
       coalesce(sum(sendable_emails), 0)::BIGINT AS sendable_emails,
       coalesce(sum(unique_valid_emails), 0)::BIGINT AS unique_valid_emails
FROM stored_daily
"""

DATE_BOUNDS = "SELECT min(metric_date) AS date_min, max(metric_date) AS date_max FROM stored_daily"

DAILY_SERIES_LONG = "\nUNION ALL\n".join(
    f"SELECT metric_date, '{m}' AS variable, {m}::DOUBLE AS value FROM stored_daily"
    for m in ["total_rows", "with_email", "valid_emails", "invalid_emails", "duplicates_extra_rows",
              "unique_valid_emails", "sendable_emails", "total_opens", "total_clicks"]
)

TOP_DOMAINS_HISTORY = """
SELECT domain, sum(cnt)::BIGINT AS cnt FROM stored_domains
GROUP BY domain ORDER BY cnt DESC, domain LIMIT 10
"""

EMAIL_HISTORY_PAGE_4 = """
SELECT email, occurrences, first_seen, last_seen, rank FROM (
  SELECT *, row_number() OVER (ORDER BY occurrences DESC, email)::BIGINT AS rank FROM stored_history)
WHERE rank BETWEEN 31 AND 40
"""

_CUBE_FIELDS = ["agency", "Destination", "condactivacion", "month"]
REPORT_CUBE = classified() + f"""
, m AS (SELECT *, date_trunc('month', day)::DATE AS month FROM c)
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({f}) = 0 THEN '{f}' END" for f in _CUBE_FIELDS)}) AS grouped_by,
       {", ".join(_CUBE_FIELDS)}, count(*) AS total, count(*) FILTER (present) AS with_email,
       count(*) FILTER (valid) AS valid, count(DISTINCT key) AS unique_sendable
FROM m GROUP BY CUBE ({", ".join(_CUBE_FIELDS)})
"""
