"""Cross-check SQL (DuckDB) stating which name each spelling of a dimension gets.

``lower`` equals full case folding for letters without special folding rules.
"""

from mailpulse.operators.classify_sql import WHITESPACE_SQL

DIMENSION_NAMES = f"""
WITH v AS (
  SELECT field, value, count(*) AS value_rows, trim(value, {WHITESPACE_SQL}) AS spelling
  FROM (SELECT agency, "Destination", condactivacion FROM contact_rows)
  UNPIVOT (value FOR field IN (agency, "Destination", condactivacion)) GROUP BY ALL)
, s AS (SELECT field, spelling, lower(nfc_normalize(spelling)) AS same, sum(value_rows) AS n FROM v WHERE spelling <> '' GROUP BY ALL)
, n AS (SELECT field, same, arg_min(spelling, (-n, spelling)) AS name, sum(n)::BIGINT AS name_rows FROM s GROUP BY ALL)
SELECT field, value, name, value_rows, name_rows
FROM v JOIN s USING (field, spelling) JOIN n USING (field, same)
"""
