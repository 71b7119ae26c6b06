"""Cross-check SQL (DuckDB dialect) for the row classification.

Used by the tests as an independent statement of what the Spark jobs
compute, over tables registered as views under their own names.
"""

# The 29 whitespace characters trimmed around an address, by code point.
_WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760,
             8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
             8232, 8233, 8239, 8287, 12288]
WHITESPACE_SQL = " || ".join(f"chr({c})" for c in _WS_CODES)

EMAIL_FORMAT_RE2 = r"[A-Za-z0-9._%+''-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def classified(source: str = "contact_rows", date_expr: str = "CAST(Fecha_de_creacion AS DATE)",
               email_expr: str = "Email") -> str:
    """A CTE ``c`` adding clean, present, valid, key, domain, day, ov, cv."""
    return f"""
WITH c0 AS (
  SELECT *, trim({email_expr}, {WHITESPACE_SQL}) AS clean, {date_expr} AS day,
         TRY_CAST(opens AS DOUBLE) AS o_raw, TRY_CAST(clicks AS DOUBLE) AS c_raw
  FROM {source}
), c AS (
  SELECT *,
         coalesce(clean <> '', false) AS present,
         coalesce(regexp_full_match(clean, '{EMAIL_FORMAT_RE2}'), false) AS valid,
         CASE WHEN coalesce(regexp_full_match(clean, '{EMAIL_FORMAT_RE2}'), false)
              THEN lower(clean) END AS key,
         CASE WHEN coalesce(regexp_full_match(clean, '{EMAIL_FORMAT_RE2}'), false)
              THEN split_part(lower(clean), '@', 2) END AS domain,
         CASE WHEN o_raw IS NULL OR isnan(o_raw) THEN 0.0 ELSE o_raw END AS ov,
         CASE WHEN c_raw IS NULL OR isnan(c_raw) THEN 0.0 ELSE c_raw END AS cv
  FROM c0
)
"""


# Creation day of the export's text column: ISO day with optional time.
IMPORT_DAY_SQL = (
    "CASE WHEN regexp_full_match(trim(Referido_en_fecha), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') "
    "AND substr(trim(Referido_en_fecha), 1, 4) <> '0000' "
    "THEN TRY_CAST(substr(trim(Referido_en_fecha), 1, 10) AS DATE) END"
)

DAILY_SELECT = """
SELECT day AS metric_date,
       count(*)::BIGINT AS total_rows,
       count(*) FILTER (present)::BIGINT AS with_email,
       count(*) FILTER (valid)::BIGINT AS valid_emails,
       count(*) FILTER (present AND NOT valid)::BIGINT AS invalid_emails,
       (count(*) FILTER (valid) - count(DISTINCT key))::BIGINT AS duplicates_extra_rows,
       count(DISTINCT key)::BIGINT AS unique_valid_emails,
       count(*) FILTER (valid)::BIGINT AS sendable_emails,
       sum(ov)::DOUBLE AS total_opens,
       sum(cv)::DOUBLE AS total_clicks
FROM c WHERE day IS NOT NULL GROUP BY day
"""
