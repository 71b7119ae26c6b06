"""Cross-check SQL (DuckDB) stating how the text export is loaded."""

from mailpulse.operators.classify_sql import WHITESPACE_SQL

LOADED_EXPORT = f"""
WITH t AS (SELECT *, trim(Referido_en_fecha, {WHITESPACE_SQL}) AS t FROM contact_import)
, f AS (
  SELECT *, regexp_full_match(t, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}})'
           '([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,6}})?)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?') AS accepted,
         CASE WHEN t[3] = '/' THEN t[7:10] || '-' || t[4:5] || '-' || t[1:2] ELSE t[1:10] END AS day,
         regexp_extract(t[12:], '^[0-9:.]+') AS clock
  FROM t)
, w AS (
  SELECT *, CASE WHEN accepted AND day[1:4] <> '0000' AND clock[1:2] <> '24'
                 THEN TRY_CAST(day || ' ' || CASE length(clock) WHEN 0 THEN '00:00:00' WHEN 5 THEN clock || ':00' ELSE clock END
                               AS TIMESTAMP) END AS created
  FROM f)
SELECT Email, agency, Destination, condactivacion, Localizador, created AS Fecha_de_creacion, opens, clicks,
       CASE WHEN coalesce(t, '') = '' THEN 'missing' WHEN NOT accepted THEN 'unreadable' WHEN created IS NULL THEN 'impossible' END AS problem
FROM w
"""
