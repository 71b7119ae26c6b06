"""Cross-check SQL (DuckDB) stating what the locator-linked contact groups are.

Labels spread along shared locators until every address holds the smallest
address it can reach; ``USING KEY`` keeps one label per address between steps.
"""

from mailpulse.operators.classify_sql import classified

LOCATOR_CONTACT_GROUPS = "WITH RECURSIVE" + classified().replace("\nWITH c0 AS", "\nc0 AS", 1) + """
, pairs AS (SELECT DISTINCT key, Localizador AS loc FROM c WHERE key IS NOT NULL)
, addresses AS (SELECT DISTINCT key FROM pairs)
, links AS (
  SELECT DISTINCT x.key AS a, y.key AS b FROM pairs x JOIN pairs y ON x.loc = y.loc
  WHERE x.loc IS NOT NULL AND x.loc <> '' AND x.key <> y.key
)
, label(key, low) USING KEY (key) AS (
  SELECT key, key FROM addresses
  UNION
  SELECT k.b, min(l.low)
  FROM label l JOIN links k ON l.key = k.a
  GROUP BY k.b
  HAVING min(l.low) < (SELECT r.low FROM recurring.label r WHERE r.key = k.b)
)
SELECT key AS email, low AS group_id, (count(*) OVER (PARTITION BY low))::BIGINT AS group_size
FROM label
"""
