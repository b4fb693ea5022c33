"""Session settings the jobs rely on.

* Time is UTC: offer dates, billing days and file ages are UTC calendar values.
* Adaptive query execution re-plans at run time: it coalesces small shuffle
  partitions, turns a join into a broadcast join when one side turns out small,
  and splits skewed join partitions (a hot SIRET or a big employer) into several
  tasks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session (runtime SQL settings only)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark
