"""How far distributions and agents' results depart from what they are compared with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def distribution_drift(values: DataFrame, periods: list[str], base: str) -> DataFrame:
    """The largest gap between the distribution of each feature in a period and in the ``base`` period.

    ``values`` has feature, period and value (double). Returns feature, period, values, base_mean,
    mean and drift for each feature and period that occur. Nulls are ignored; drift is null where a
    side has no values. Values are counted first, and the counts summed up in order within ranges of
    values, each a task of its own, to which the sums of the ranges before are added.
    """
    def column(period: str) -> str:
        return f"n_{period}"

    kept = values.where(F.col("value").isNotNull())
    counts = kept.groupBy("feature", "value").agg(*[F.count_if(F.col("period") == p).alias(column(p)) for p in periods])
    edges = kept.groupBy("feature").agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)]).alias("edges"))
    ranged = counts.join(F.broadcast(edges), "feature").withColumn(  # one row per feature
        "range", F.size(F.filter("edges", lambda e: e < F.col("value")))).drop("edges")
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    ranges = ranged.groupBy("feature", "range").agg(*[F.sum(column(p)).alias(column(p)) for p in periods]).select(
        "feature", "range", *[F.coalesce(F.sum(column(p)).over(before), F.lit(0)).alias(f"before_{p}") for p in periods],
        *[F.sum(column(p)).over(whole).alias(f"all_{p}") for p in periods])
    up_to = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def share(period: str):
        reached = F.sum(column(period)).over(up_to) + F.col(f"before_{period}")
        return F.when(F.col(f"all_{period}") > 0, reached / F.col(f"all_{period}"))

    shares = ranged.join(ranges, ["feature", "range"]).select("feature", *[share(p).alias(p) for p in periods])
    gaps = shares.groupBy("feature").agg(F.array(*[
        F.struct(F.lit(p).alias("period"), F.max(F.abs(F.col(f"`{p}`") - F.col(f"`{base}`"))).alias("drift"))
        for p in periods if p != base] or [F.struct(F.lit(base).alias("period"), F.lit(None).cast("double").alias("drift"))]).alias("g"))
    means = values.groupBy("feature", "period").agg(F.count("value").alias("values"), F.avg("value").alias("mean"))
    base_means = means.where(F.col("period") == base).select("feature", F.col("mean").alias("base_mean"))
    return (means.where(F.col("period") != base).join(base_means, "feature", "left")
            .join(gaps.select("feature", F.inline("g")), ["feature", "period"], "left")
            .select("feature", "period", "values", "base_mean", "mean", "drift"))


def departures_from_mix(calls: DataFrame, measures: dict, limit: float = 3.0) -> DataFrame:
    """Agents whose month departs from what their mix of call types suggests.

    ``measures`` names a value per call for each anomaly type; calls where it is null are left out.
    An agent is expected to have the mean of all agents for each call type; the departure is
    divided by the standard deviation that independent calls would give. ``calls`` has year_month,
    agent_id and call_type. Calls are summed per agent and type before anything is joined.
    """
    measured = calls.select("year_month", "agent_id", "call_type", F.explode(F.array(*[
        F.struct(F.lit(name).alias("anomaly_type"), x.cast("double").alias("x")) for name, x in measures.items()])).alias("m")).select(
        "year_month", "agent_id", "call_type", "m.*").where("x is not null")
    sums = measured.groupBy("anomaly_type", "year_month", "call_type", "agent_id").agg(F.count("*").alias("n"), F.sum("x").alias("x"))
    usual = measured.groupBy("anomaly_type", "year_month", "call_type").agg(F.avg("x").alias("mean"), F.var_pop("x").alias("variance"))
    usual = usual.withColumnRenamed("call_type", "usual_type")
    same = (sums["anomaly_type"] == usual["anomaly_type"]) & (sums["year_month"] == usual["year_month"]) & sums["call_type"].eqNullSafe(usual["usual_type"])
    months = sums.join(usual, same).select(
        sums["year_month"], "agent_id", sums["anomaly_type"], "n", "x", "mean", "variance").groupBy(
        "year_month", "agent_id", "anomaly_type").agg(
        F.sum("n").alias("calls"), F.sum("x").alias("observed"), F.sum(F.col("n") * F.col("mean")).alias("expected"),
        F.sum(F.col("n") * F.col("variance")).alias("variance"))
    z = F.when(F.col("variance") > 1e-12, (F.col("observed") - F.col("expected")) / F.sqrt("variance"))
    return months.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce((F.abs("z_score") > limit).cast("int"), F.lit(0))).drop("variance")
