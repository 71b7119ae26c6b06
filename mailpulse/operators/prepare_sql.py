"""Cross-check SQL (DuckDB) stating what the column jobs and row filters return."""

from mailpulse.operators.classify_sql import IMPORT_DAY_SQL, WHITESPACE_SQL, classified

_ROW = ("Email, agency, Destination, condactivacion, Localizador, Fecha_de_creacion, "
        "opens, clicks, loaded_at")

CLEAN_EMAIL = f"SELECT Email, trim(Email, {WHITESPACE_SQL}) AS clean FROM contact_rows"

EMAIL_KEY = classified() + "SELECT Email, key FROM c"

EMAIL_DOMAIN = classified() + "SELECT Email, domain FROM c"

COERCE_COUNTERS = classified() + "SELECT opens, clicks, ov AS opens_value, cv AS clicks_value FROM c"

PARSE_METRIC_DATE = f"SELECT Referido_en_fecha AS raw, {IMPORT_DAY_SQL} AS metric_date FROM contact_import"

PROJECT_CONTACTS = """
SELECT Email AS email, Referido_en_fecha AS created_at, opens, 0.0::DOUBLE AS clicks
FROM contact_import
"""

CHECK_REQUIRED_COLUMNS = """
SELECT t.table_name, r.role, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns i
               WHERE i.table_name = t.table_name AND i.column_name = r.column_name) AS present
FROM (VALUES ('contact_rows'), ('contact_import')) t(table_name),
     (VALUES ('email', 'Email'), ('date', 'Fecha_de_creacion')) r(role, column_name)
"""

FILTER_DATE_RANGE = f"""
SELECT {_ROW} FROM contact_rows
WHERE CAST(Fecha_de_creacion AS DATE) BETWEEN DATE '2024-12-20' AND DATE '2025-01-05'
"""

FILTER_DATE_RANGE_MIDNIGHT = f"""
SELECT {_ROW} FROM contact_rows
WHERE Fecha_de_creacion >= TIMESTAMP '2024-12-20 00:00:00'
  AND Fecha_de_creacion <= TIMESTAMP '2025-01-05 00:00:00'
"""

DROP_UNDATED = f"SELECT {_ROW} FROM contact_rows WHERE Fecha_de_creacion IS NOT NULL"

FILTER_HAS_EMAIL = classified() + f"SELECT {_ROW} FROM c WHERE present"

FILTER_VALID_EMAIL = classified() + f"SELECT {_ROW} FROM c WHERE valid"

FILTER_INVALID_EMAIL = classified() + f"SELECT {_ROW} FROM c WHERE present AND NOT valid"

FILTER_DIMENSIONS = f"""
SELECT {_ROW} FROM contact_rows
WHERE regexp_matches(agency, 'bdr', 'i')
  AND regexp_matches(Destination, 'bahía', 'i')
  AND regexp_matches(condactivacion, 'pre', 'i')
"""

FILTER_DIMENSIONS_NULL_AS_TEXT = f"""
SELECT {_ROW} FROM contact_rows WHERE regexp_matches(coalesce(agency, 'None'), 'no', 'i')
"""

FILTER_REPEATED = classified() + """
SELECT key AS email, count(*)::BIGINT AS occurrences FROM c WHERE valid
GROUP BY key HAVING count(*) > 1
"""

FLAG_DUPLICATES = classified() + f"""
SELECT {_ROW}, coalesce(valid AND count(key) OVER (PARTITION BY key) > 1, false) AS is_duplicate
FROM c
"""
