"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans at every shuffle: it coalesces small
# partitions, splits skewed join partitions (a hot address or agency) and
# turns joins with a small measured side into broadcasts. Timestamps have
# no zone, so the session zone only matters for zoned inputs; UTC keeps
# day boundaries stable. Checkpoint files of iterative jobs (one per
# connected-components round) are removed once nothing references them;
# that setting takes effect when the session's context starts.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
