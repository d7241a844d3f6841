"""Keeps the stored order table in step with the change log, reading each change file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsight.operators import changelog as CL
from opsight.sources import schemas
from opsight.sources.versioned import VersionedTable
from opsight.streaming.common import await_query, job_root, source_path, with_trigger

FILES_A_BATCH = 1000


def start_order_merge(spark: SparkSession, source: str, orders: VersionedTable, checkpoint: str,
                      schedule: str | None = None, max_files: int = FILES_A_BATCH):
    """Merge arriving changes into the stored orders batch by batch; returns the query.

    Orders keep the number of their last change, deleted ones too. A change that comes again or
    late, and a batch that is repeated after a failure, therefore alter nothing.
    """
    changes = spark.readStream.schema(schemas.ORDER_CHANGES).option("maxFilesPerTrigger", max_files).parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = CL.distinct_changes(batch).persist()  # used to find the buckets and to merge
        orders.merge(changed, CL.merge_changes)
        changed.unpersist()

    return with_trigger(changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), schedule).start()


def stored_orders(spark: SparkSession, tables_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{job_root(spark, 'order_state', tables_dir)}/orders", CL.STATE_SCHEMA, "o_orderkey")


def incoming_orders_state(spark: SparkSession, tables_dir: str, schedule: str | None = None) -> DataFrame:
    """Merge what is new in the change log into the stored orders; returns the live ones."""
    orders = stored_orders(spark, tables_dir)
    checkpoint = f"{job_root(spark, 'order_state', tables_dir)}/checkpoint"
    await_query(start_order_merge(spark, source_path(tables_dir, "order_changes"), orders, checkpoint, schedule), schedule)
    return CL.live_orders(orders.read())


INCOMING_ORDERS_STATE_SQL = """WITH c AS (SELECT DISTINCT * FROM order_changes),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY change_id DESC) = 1)
SELECT o_orderkey, o_comment, change_id AS last_change_id, changed_at FROM l WHERE action = 'INSERT'"""
