"""Storage lifecycle and landed-file integrity, as jobs over file listings.

Neither operator touches the files: ``retention_plan`` returns the action a
lifecycle rule would take for each file, and ``check_file_integrity`` compares
what landed with what a manifest promised.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.functions import whole_days_between


@dataclass(frozen=True)
class RetentionRules:
    """Ages in days at which files move or go; ``None`` turns a rule off.

    The defaults are the bucket's lifecycle: cold tier at 30 days, deletion at 365
    days, and deletion of geography extracts at 90 days.
    """

    cold_after_days: int | None = 30
    delete_after_days: int | None = 365
    geo_delete_after_days: int | None = 90
    geo_marker: str = "/raw/geo/"
    hot_class: str = "STANDARD"


def retention_plan(
    inventory: DataFrame, as_of: dt.datetime | str, rules: RetentionRules = RetentionRules()
) -> DataFrame:
    """Action per file: ``'delete'``, ``'cold'`` or ``'keep'``; nothing is deleted.

    A rule applies once the file's age in whole days reaches its threshold; deletion
    wins over tiering, and a file already out of the hot class never moves again.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    age = whole_days_between("created_at", F.lit(as_of))
    is_geo = F.col("path").contains(rules.geo_marker)
    delete = F.lit(False)
    if rules.geo_delete_after_days is not None:
        delete = delete | (is_geo & (age >= rules.geo_delete_after_days))
    if rules.delete_after_days is not None:
        delete = delete | (~is_geo & (age >= rules.delete_after_days))
    cold = F.lit(False)
    if rules.cold_after_days is not None:
        cold = (F.col("storage_class") == rules.hot_class) & (age >= rules.cold_after_days)
    action = (
        F.when(F.coalesce(delete, F.lit(False)), F.lit("delete"))
        .when(F.coalesce(cold, F.lit(False)), F.lit("cold"))
        .otherwise(F.lit("keep"))
    )
    return inventory.select("path", age.alias("age_jours"), action.alias("action"))


# Above this size the binary-file source cannot hold a file's content in one row,
# so such files are checked by size only.
CONTENT_LIMIT_BYTES = 2 * 1024**3 - 1


def landed_files(spark: SparkSession, path: str, glob: str = "*", limit: int = CONTENT_LIMIT_BYTES) -> DataFrame:
    """Listing of landed files with size and SHA-256 of their content.

    Uses the binary-file source, so hashing runs on the executors, one task per
    file split. Files too large for one row get a null checksum (size only).
    """
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
    )
    # The content of larger files must not be read at all: the filter reaches the listing.
    small = df.where(F.col("length") <= limit).select("path", "length", F.sha2("content", 256).alias("sha256"))
    large = df.where(F.col("length") > limit).select("path", "length", F.lit(None).cast("string").alias("sha256"))
    return small.union(large)


def check_file_integrity(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files whose presence, size or checksum disagrees with the manifest.

    ``landed`` and ``manifest`` both have ``path, length, sha256`` (a null checksum
    is not compared). Statuses: ``missing`` (promised, not landed), ``unexpected``
    (landed, not promised), ``empty`` (zero bytes), ``size_mismatch`` and
    ``checksum_mismatch``. Files that agree are not returned. The binary-file source
    does not list zero-byte files, so a promised zero-byte file reports ``empty``.
    """
    l = landed.select(
        "path", F.col("length").alias("landed_length"), F.col("sha256").alias("landed_sha256")
    )
    m = manifest.select(
        "path", F.col("length").alias("expected_length"), F.col("sha256").alias("expected_sha256")
    )
    j = l.join(m, "path", "full_outer")
    status = (
        F.when(F.col("landed_length").isNull() & (F.col("expected_length") == 0), F.lit("empty"))
        .when(F.col("landed_length").isNull(), F.lit("missing"))
        .when(F.col("expected_length").isNull(), F.lit("unexpected"))
        .when(F.col("landed_length") == 0, F.lit("empty"))
        .when(F.col("landed_length") != F.col("expected_length"), F.lit("size_mismatch"))
        .when(
            F.col("landed_sha256").isNotNull()
            & F.col("expected_sha256").isNotNull()
            & (F.lower("landed_sha256") != F.lower("expected_sha256")),
            F.lit("checksum_mismatch"),
        )
    )
    return j.select(
        "path", "expected_length", "landed_length", status.alias("statut")
    ).where(F.col("statut").isNotNull())
