"""Calls over time: how many are in progress at once, and customers whose calls escalate again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def concurrent_calls(calls: DataFrame) -> DataFrame:
    """The most calls in progress at once and their mean number, per channel and clock hour.

    ``calls`` has channel, call_start_ts and call_end_ts (exclusive). Each call is cut at the full
    hours, so every hour stands for itself. Starts and ends at one moment are counted first, then
    summed up minute by minute, so that a busy hour is no single task's work.
    """
    start, end, hour = F.col("call_start_ts"), F.col("call_end_ts"), F.col("hour_start")

    def into_hour(ts):
        return F.minute(ts) * 60 + F.expr(f"extract(SECOND FROM {ts})")

    first = start - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(start), F.expr("extract(SECOND FROM call_start_ts)"))
    parts = calls.where(end > start).select(
        "channel", "call_start_ts", "call_end_ts", F.explode(F.sequence(first, end, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    ).where(hour < end).select(
        "channel", "hour_start", F.when(start > hour, into_hour("call_start_ts")).otherwise(0).alias("begun"),
        F.when(end < hour + F.expr("INTERVAL 1 HOUR"), into_hour("call_end_ts")).otherwise(3600).alias("ended"))
    moments = parts.select("channel", "hour_start", F.inline(F.array(
        F.struct(F.col("begun").alias("second"), F.lit(1).alias("change"), (-F.col("begun")).alias("busy")),
        F.struct(F.col("ended").alias("second"), F.lit(-1).alias("change"), F.col("ended").alias("busy")))))
    counted = moments.groupBy("channel", "hour_start", "second").agg(F.sum("change").alias("change"), F.sum("busy").alias("busy"))
    minute = Window.partitionBy("channel", "hour_start", "minute").orderBy("second")
    minutes = counted.withColumn("minute", F.floor(F.col("second") / 60)).withColumn(
        "in_progress", F.sum("change").over(minute)).groupBy("channel", "hour_start", "minute").agg(
        F.sum("change").alias("change"), F.max("in_progress").alias("peak"), F.sum("busy").alias("busy"))
    before = Window.partitionBy("channel", "hour_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.withColumn("peak", F.col("peak") + F.coalesce(F.sum("change").over(before), F.lit(0)))
    return carried.groupBy("channel", "hour_start").agg(
        F.max("peak").alias("peak_calls"), (F.sum("busy").cast("double") / 3600).alias("mean_calls"))


def repeated_escalations(calls: DataFrame, days: int = 7) -> DataFrame:
    """Series of two or more escalated calls of a customer, each at most ``days`` after the one before.

    ``calls`` has one row per call. Calls without a customer or a start time are left out.
    """
    escalated = calls.where("call_handle_type = 'ESCALATED' and customer_id is not null and call_start_ts is not null")
    # a call that starts exactly when the gap is over still joins the session
    series = escalated.groupBy("customer_id", F.session_window("call_start_ts", f"{int(days)} days")).agg(
        F.min("call_start_ts").alias("first_call_ts"), F.max("call_start_ts").alias("last_call_ts"),
        F.count("*").alias("escalations"), F.size(F.collect_set("agent_id")).cast("long").alias("agents"),
        F.array_sort(F.collect_list(F.struct("call_start_ts", "call_id"))).alias("calls"))
    return series.where("escalations > 1").select(
        "customer_id", "first_call_ts", "last_call_ts", "escalations", "agents", F.col("calls.call_id").alias("call_ids"))
