"""Cross-check SQL (DuckDB) stating what the daily, monthly and per-agency aggregates return."""

from mailpulse.operators.classify_sql import DAILY_SELECT, IMPORT_DAY_SQL, WHITESPACE_SQL, classified

METRICS_DAILY = classified() + DAILY_SELECT

METRICS_DAILY_NULL_AS_TEXT = classified(email_expr="coalesce(Email, 'None')") + DAILY_SELECT

IMPORT_METRICS_DAILY = classified("contact_import", IMPORT_DAY_SQL) + DAILY_SELECT

DAILY_QUALITY_COUNTS = classified() + """
SELECT day AS metric_date, count(*)::BIGINT AS total_rows,
       count(*) FILTER (present)::BIGINT AS with_email,
       count(*) FILTER (valid)::BIGINT AS valid_emails,
       count(*) FILTER (present AND NOT valid)::BIGINT AS invalid_emails,
       count(*) FILTER (valid)::BIGINT AS sendable_emails
FROM c WHERE day IS NOT NULL GROUP BY day
"""

DAILY_UNIQUE_EMAILS = classified() + """
SELECT day AS metric_date, count(DISTINCT key)::BIGINT AS unique_valid_emails
FROM c WHERE day IS NOT NULL GROUP BY day
"""

DAILY_DUPLICATE_ROWS = classified() + """
SELECT day AS metric_date,
       (count(key) - count(DISTINCT key))::BIGINT AS duplicates_extra_rows
FROM c WHERE day IS NOT NULL GROUP BY day
"""

DAILY_ENGAGEMENT = classified() + """
SELECT day AS metric_date, sum(ov)::DOUBLE AS total_opens, sum(cv)::DOUBLE AS total_clicks
FROM c WHERE day IS NOT NULL GROUP BY day
"""

DOMAINS_DAILY = classified() + """
SELECT day AS metric_date, domain, count(*)::BIGINT AS cnt
FROM c WHERE day IS NOT NULL AND valid GROUP BY day, domain
"""

EMAIL_HISTORY = classified() + """
SELECT key AS email, count(*)::BIGINT AS occurrences, min(day) AS first_seen, max(day) AS last_seen
FROM c WHERE day IS NOT NULL AND valid GROUP BY key
"""

OCCURRENCES_BY_DIMENSION = """
SELECT lower(Email) AS email, agency, Destination, condactivacion, Localizador,
       CAST(Fecha_de_creacion AS DATE) AS metric_date, count(*)::BIGINT AS occurrences
FROM contact_rows
WHERE Fecha_de_creacion IS NOT NULL AND Email IS NOT NULL AND agency IS NOT NULL
  AND Destination IS NOT NULL AND condactivacion IS NOT NULL AND Localizador IS NOT NULL
GROUP BY ALL
"""

MONTHLY_METRICS = classified() + """
SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month,
       count(*)::BIGINT AS total_rows,
       count(*) FILTER (present)::BIGINT AS with_email,
       count(*) FILTER (valid)::BIGINT AS valid_emails,
       count(*) FILTER (present AND NOT valid)::BIGINT AS invalid_emails,
       count(DISTINCT key)::BIGINT AS unique_valid_emails,
       (count(key) - count(DISTINCT key))::BIGINT AS duplicates_extra_rows
FROM c WHERE day IS NOT NULL GROUP BY 1, 2
"""

KPIS_BY_AGENCY = classified() + """
SELECT agency, count(*)::BIGINT AS total,
       count(*) FILTER (present)::BIGINT AS with_email,
       count(*) FILTER (valid)::BIGINT AS valid,
       count(DISTINCT key)::BIGINT AS unique_sendable
FROM c GROUP BY agency
"""

EMAIL_HISTORY_BY_AGENCY = classified() + """
SELECT key AS email, agency, count(*)::BIGINT AS occurrences,
       count(DISTINCT nullif(Localizador, ''))::BIGINT AS bookings,
       min(day) AS first_seen, max(day) AS last_seen
FROM c WHERE day IS NOT NULL AND valid GROUP BY key, agency
"""

INVALID_EMAIL_REASONS = classified() + f"""
SELECT day AS metric_date,
       CASE WHEN lower(clean) IN ('n/a', 'sin correo', 'no tiene', 'null', 'none', '0', '-', '.') THEN 'placeholder'
            WHEN NOT contains(clean, '@') THEN 'no_at'
            WHEN len(string_split(clean, '@')) > 2 THEN 'several_at'
            WHEN translate(clean, {WHITESPACE_SQL}, '') <> clean THEN 'inner_space'
            WHEN strlen(clean) > length(clean) THEN 'non_ascii'
            WHEN NOT regexp_matches(clean, '[.][A-Za-z][A-Za-z]+$') THEN 'no_top_level_domain'
            ELSE 'other' END AS reason,
       count(*)::BIGINT AS invalid_rows
FROM c WHERE day IS NOT NULL AND present AND NOT valid GROUP BY 1, 2
"""
