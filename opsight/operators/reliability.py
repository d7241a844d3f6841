"""How far vehicles get without a failure, and where failures cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_KM = 1000


def observed_mileage(vehicles: DataFrame, readings: DataFrame, claims: DataFrame) -> DataFrame:
    """Each vehicle's supplier, greatest mileage up to its first claim, and whether it has one.

    Vehicles without a timed reading by then are left out.
    """
    first = claims.groupBy("vin").agg(F.min("claim_date").alias("first_claim"))
    known = vehicles.select("vin", "fuel_pump_supplier").join(first, "vin", "left")
    return (readings.where("snapshot_timestamp is not null").select("vin", "snapshot_timestamp", "odometer_km").join(known, "vin")
            .where("first_claim is null or snapshot_timestamp <= first_claim").groupBy("vin")
            .agg(F.first("fuel_pump_supplier").alias("fuel_pump_supplier"), F.max("odometer_km").alias("last_km"),
                 F.max(F.col("first_claim").isNotNull().cast("int")).alias("failed")))


def surviving_share(lives: DataFrame) -> DataFrame:
    """Share of vehicles that reach each mileage without a failure, by the product-limit estimate.

    ``lives`` has fuel_pump_supplier, last_km and failed (0 or 1) per vehicle. Vehicles are counted
    per mileage first. Sums over all mileages are made of sums within ranges of 1,000 km, each a
    task of its own, and of the few sums of the ranges before or after.
    """
    group = ["fuel_pump_supplier", "range"]

    def summed(df: DataFrame, column: str, out: str, upwards: bool) -> DataFrame:
        """Add the sum of a column over a supplier's rows from one end up to each row."""
        order = F.col("odometer_km") if upwards else F.col("odometer_km").desc()
        far = F.col("range") if upwards else F.col("range").desc()
        inside = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        others = Window.partitionBy("fuel_pump_supplier").orderBy(far).rowsBetween(Window.unboundedPreceding, -1)
        ranges = df.groupBy(*group).agg(F.sum(column).alias("whole")).select(
            F.col("fuel_pump_supplier").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("whole").over(others), F.lit(0)).alias("carried"))
        rows = df.withColumn("within", F.sum(column).over(inside))
        return (rows.join(ranges, rows["fuel_pump_supplier"].eqNullSafe(ranges["of"]) & rows["range"].eqNullSafe(ranges["at"]))
                .withColumn(out, F.col("within") + F.col("carried")).drop("within", "of", "at", "carried"))

    counts = lives.groupBy("fuel_pump_supplier", F.col("last_km").alias("odometer_km")).agg(
        F.count("*").alias("ended"), F.sum("failed").alias("failures")).withColumn("range", F.floor(F.col("odometer_km") / RANGE_KM))
    at_risk = summed(counts, "ended", "at_risk", upwards=False).where("failures > 0")
    # only the last vehicles of a supplier can all fail, so no later row needs the logarithm of zero
    left = 1 - F.col("failures") / F.col("at_risk")
    logs = at_risk.withColumn("log_left", F.when(left > 0, F.log(left)).otherwise(0.0))
    return summed(logs, "log_left", "log_share", upwards=True).select(
        "fuel_pump_supplier", "odometer_km", "failures", "at_risk",
        F.when(F.col("failures") == F.col("at_risk"), 0.0).otherwise(F.exp("log_share")).alias("surviving_share"))


def failure_clusters(vehicles: DataFrame, failed: DataFrame, limit: float = 3.0) -> DataFrame:
    """Failures per assembly plant and per supplier against those that the other factor explains.

    ``failed`` has the vins that failed. Vehicles are counted per pair of plant and supplier;
    all else works on these few counts.
    """
    factors = ("assembly_plant", "fuel_pump_supplier")
    flagged = vehicles.join(failed.select("vin").distinct().withColumn("failed", F.lit(1)), "vin", "left")
    cells = flagged.groupBy(*factors).agg(F.count("*").alias("n"), F.count("failed").alias("f"))
    out = None
    for factor, other in (factors, factors[::-1]):
        same = Window.partitionBy(other)
        share = cells.withColumn("p", F.sum("f").over(same) / F.sum("n").over(same))
        rows = share.groupBy(F.lit(factor).alias("factor"), F.col(factor).alias("value")).agg(
            F.sum("n").alias("vehicles"), F.sum("f").alias("failures"), F.sum(F.col("n") * F.col("p")).alias("expected_failures"),
            F.sum(F.col("n") * F.col("p") * (1 - F.col("p"))).alias("variance"))
        out = rows if out is None else out.union(rows)
    z = F.when(F.col("variance") > 0, (F.col("failures") - F.col("expected_failures")) / F.sqrt("variance"))
    return out.withColumn("z_score", z).withColumn("is_cluster", F.coalesce((F.col("z_score") > limit).cast("int"), F.lit(0))).drop("variance")
