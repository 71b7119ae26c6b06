"""mailpulse: email data-quality metrics for large contact tables, on Spark.

The library turns a table of booking contacts into daily email-quality
metrics, daily domain counts and per-address history; keeps those
aggregates current through full rebuilds, date-range refreshes or a
stream of landing rows; and answers filtered and all-time reports.

Every job is a plain ``DataFrame -> DataFrame`` composition of built-in
Spark operators, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
