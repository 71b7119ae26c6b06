"""Cross-check SQL (DuckDB) stating what the jobs on addresses return."""

from mailpulse.operators.classify_sql import EMAIL_FORMAT_RE2, WHITESPACE_SQL, classified

SENDABLE_CONTACTS = classified() + """
SELECT email, occurrences, agency, Destination, condactivacion, Localizador, Fecha_de_creacion FROM (
  SELECT key AS email, count(*) OVER (PARTITION BY key) AS occurrences, agency, Destination, condactivacion,
         Localizador, Fecha_de_creacion,
         row_number() OVER (PARTITION BY key ORDER BY Fecha_de_creacion DESC NULLS LAST, loaded_at DESC NULLS LAST,
           Localizador DESC NULLS LAST, agency DESC NULLS LAST, Destination DESC NULLS LAST,
           condactivacion DESC NULLS LAST) AS place
  FROM c WHERE valid AND split_part(key, '@', 1) NOT IN ('info', 'noreply'))
WHERE place = 1
"""

UNREACHABLE_BOOKINGS = classified() + """
SELECT Localizador, count(*) AS contact_count, count(*) FILTER (NOT present) AS empty_count,
       count(*) FILTER (present) AS invalid_count,
       coalesce(list_sort(list(DISTINCT agency) FILTER (agency IS NOT NULL)), []) AS agencies,
       max(Fecha_de_creacion) AS last_created
FROM c WHERE Localizador <> '' GROUP BY Localizador HAVING NOT bool_or(valid)
"""

MISSPELT_DOMAINS = classified() + """
, d AS (SELECT domain, count(*) AS valid_rows, count(DISTINCT key) AS emails FROM c WHERE valid GROUP BY domain)
, popular AS (SELECT * FROM d WHERE valid_rows * 100 >= (SELECT sum(valid_rows) FROM d))
, near AS (
  SELECT d.domain, p.domain AS suggested_domain, levenshtein(d.domain, p.domain)::INT AS distance, d.valid_rows, d.emails,
         row_number() OVER (PARTITION BY d.domain ORDER BY levenshtein(d.domain, p.domain), p.valid_rows DESC, p.domain) AS place
  FROM d, popular p WHERE d.domain NOT IN (SELECT domain FROM popular) AND levenshtein(d.domain, p.domain) <= 2)
SELECT domain, suggested_domain, distance, valid_rows, emails,
       (SELECT count(DISTINCT k.key) FROM c k WHERE k.domain = near.domain AND split_part(k.key, '@', 1) || '@' ||
          near.suggested_domain IN (SELECT key FROM c WHERE valid)) AS known_emails
FROM near WHERE place = 1
"""

REPAIRED_EMAILS = classified() + f"""
, m AS (SELECT clean, count(*) AS affected_rows FROM c WHERE present AND NOT valid GROUP BY clean)
, pieces AS (
  SELECT clean, affected_rows, unnest(regexp_split_to_array(replace(replace(clean, chr(8203), ''), chr(65279), ''), '[,;]')) AS piece
  FROM m)
, found AS (
  SELECT DISTINCT clean AS malformed, lower(rtrim(ltrim(piece, {WHITESPACE_SQL}), {WHITESPACE_SQL} || '.')) AS email, affected_rows
  FROM pieces
  WHERE regexp_full_match(rtrim(ltrim(piece, {WHITESPACE_SQL}), {WHITESPACE_SQL} || '.'), '{EMAIL_FORMAT_RE2}'))
SELECT *, email IN (SELECT key FROM c WHERE valid) AS known FROM found
"""
