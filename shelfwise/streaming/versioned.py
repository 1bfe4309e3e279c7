"""Merge-on-read tables fed by micro-batches.

A ``VersionedTable`` is a Parquet folder partitioned by ``batch_id``.  Each
micro-batch writes its rows into its own partition with a dynamic partition
overwrite, so a batch that is replayed after a failure rewrites exactly the
same partition instead of adding a copy.  Together with the stream's
checkpoint (which records which delivery files each batch id covered) this
gives exactly-once results across restarts.

Readers reduce the partitions to the current state: per key, the row with the
greatest version columns.  Because that reduction is a maximum, the current
state does not depend on the order in which late or corrected rows arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



class VersionedTable:
    def __init__(self, path: str, key: list[str], version: list[str]):
        self.path = path.rstrip("/")
        self.key = key
        self.version = version
        self.schema = None

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows as partition ``batch_id`` (idempotent)."""
        stored = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        self.schema = stored.schema
        (
            stored.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every stored row with the batch that wrote it.

        Batches without rows leave no file to read the columns from, so those of the last batch are used.
        """
        return (spark.read.schema(self.schema) if self.schema else spark.read).parquet(self.path)

    def current(self, spark: SparkSession, only: DataFrame | None = None, within: Column | None = None) -> DataFrame:
        """Per key, the row with the greatest version (ties broken by later batch).

        ``only`` holds values of some key columns; keys with other values are left out before anything is compared.
        ``within`` is a condition on key columns.  Files that hold no row which meets it are not read.
        """
        changes = self.changes(spark)
        if within is not None:
            changes = changes.where(within)
        if only is not None:
            changes = changes.join(only, only.columns, "left_semi")
        return newest_per_key(changes, self.key, [*self.version, "batch_id"]).drop("batch_id")


def newest_per_key(rows: DataFrame, key: list[str], version: list[str]) -> DataFrame:
    """Keep the row with the greatest version per key.

    An aggregation, so repeated deliveries of one key collapse in each task
    before the shuffle.  The row is compared and moved as one value: select the
    columns needed first, as those not read afterwards are moved as well.
    """
    others = [c for c in rows.columns if c not in {*key, *version}]
    newest = rows.groupBy(*key).agg(F.max(F.struct(*[c for c in version if c not in key], *others)).alias("_newest"))
    return newest.select(*key, "_newest.*").select(*rows.columns)
