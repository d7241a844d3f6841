"""Operators on the order change log (inserts, deletes, and updates as delete+insert pairs).

A redelivered change repeats its ``change_id`` and is identical, so changes are keyed on
it. The current order table is the last change per order in ``change_id`` order; keeping
deleted orders as tombstones in the stored state means a late redelivery of an older
insert cannot bring a deleted order back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_SCHEMA = T.StructType([
    T.StructField("o_orderkey", T.LongType()), T.StructField("o_comment", T.StringType()),
    T.StructField("last_change_id", T.LongType()), T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("is_live", T.BooleanType())])


def distinct_changes(log: DataFrame) -> DataFrame:
    """One row per change; redelivered copies are identical, so a hash-aggregated distinct suffices."""
    return log.distinct()


def is_new_insert():
    return (F.col("action") == "INSERT") & (F.col("is_update") == F.lit(False))


def new_inserts(log: DataFrame) -> DataFrame:
    """Plain inserts: deletes and both halves of updates are dropped."""
    return distinct_changes(log.filter(is_new_insert())).select("change_id", "o_orderkey", "o_comment", "changed_at")


def merge_changes(changes: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Apply changes to a stored state (with tombstones); returns the new state.

    Per order the change with the greatest change_id wins, whether it comes from the state
    or from the new changes; a change already reflected in the state loses to it or ties
    with it. ``max_by`` is a partial aggregate, so an order updated very often still costs
    only its share of map-side work.
    """
    incoming = changes.select(
        "o_orderkey", "o_comment", F.col("change_id").alias("last_change_id"), "changed_at",
        (F.col("action") == "INSERT").alias("is_live"))
    if state is not None:
        incoming = incoming.unionByName(state.select(*STATE_SCHEMA.names))
    last = incoming.groupBy("o_orderkey").agg(
        F.max_by(F.struct("o_comment", "last_change_id", "changed_at", "is_live"), "last_change_id").alias("s"))
    return last.select("o_orderkey", "s.o_comment", "s.last_change_id", "s.changed_at", "s.is_live")


def live_orders(state: DataFrame) -> DataFrame:
    return state.filter("is_live").select("o_orderkey", "o_comment", "last_change_id", "changed_at")


def pending_inserts(log: DataFrame, consumed: DataFrame | None = None) -> DataFrame:
    """New inserts whose change_id is not in ``consumed`` (a frame with a change_id column)."""
    ins = new_inserts(log)
    if consumed is not None:
        ins = ins.join(consumed.select("change_id").distinct(), "change_id", "left_anti")
    return ins.select("change_id", "o_orderkey", "o_comment")
