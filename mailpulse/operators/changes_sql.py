"""Cross-check SQL (DuckDB) stating what the jobs over the contact change feed return."""

from mailpulse.operators.classify_sql import DAILY_SELECT, classified

_EXISTING = """(
  SELECT * FROM (SELECT * FROM contact_changes QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1)
  WHERE op <> 'delete')"""

METRICS_OF_CHANGED_CONTACTS = classified(_EXISTING) + DAILY_SELECT
