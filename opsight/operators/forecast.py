"""Daily series and a per-series trend-plus-weekday forecaster built from aggregates.

Fit, per series key: an ordinary least-squares trend on day offsets (so missing days are
gaps, not zeros), then mean residuals per weekday, then the trend refitted on the
weekday-adjusted values and the weekday means recomputed (one backfitting pass). The
residual standard deviation gives a 95% interval. Every step is a grouped aggregate or a
join on the series key, so any number of series fit in parallel; the fitted model is a
small table that predicts any horizon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z95 = 1.959963984540054
ORIGIN = "1970-01-01"


def daily_series(lineitem: DataFrame) -> DataFrame:
    """Shipped quantity per ship date: one 'ALL' series plus one per non-null return flag.

    One ``rollup`` pass computes both levels; the grand-total row is dropped.
    """
    d = lineitem.select(F.to_date("l_shipdate").alias("ship_date"), "l_returnflag", "l_quantity").filter(
        F.col("ship_date").isNotNull())
    g = d.rollup("ship_date", "l_returnflag").agg(F.grouping_id().alias("_g"), F.sum("l_quantity").alias("total_quantity"))
    g = g.filter(((F.col("_g") == 0) & F.col("l_returnflag").isNotNull()) | (F.col("_g") == 1))
    return g.select(F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("l_returnflag")).alias("series_key"),
                    "ship_date", F.col("total_quantity").cast("double"))


def _x(date_col: str):
    return F.datediff(F.col(date_col), F.lit(ORIGIN).cast("date")).cast("double")


def _dow(date_col: str):
    return (F.dayofweek(F.col(date_col)) - 1).cast("int")


def _trend(obs: DataFrame, target: str) -> DataFrame:
    t = obs.groupBy("series_key").agg(F.regr_slope(target, "x").alias("slope"), F.regr_intercept(target, "x").alias("intercept"),
                                      F.avg(target).alias("mean_y"))
    # a single observed day (or one distinct offset) has no slope: fall back to a flat level
    return t.select("series_key", F.coalesce("slope", F.lit(0.0)).alias("slope"),
                    F.coalesce("intercept", F.col("mean_y")).alias("intercept"))


def _weekday(obs: DataFrame, trend: DataFrame, target: str) -> DataFrame:
    r = obs.join(trend, "series_key").withColumn("res", F.col(target) - F.col("intercept") - F.col("slope") * F.col("x"))
    return r.groupBy("series_key", "dow").agg(F.avg("res").alias("effect"))


def fit(series: DataFrame, key: str = "series_key", date_col: str = "ship_date", value_col: str = "total_quantity") -> DataFrame:
    """Fit every series; returns one model row per series key."""
    obs = series.select(F.col(key).alias("series_key"), F.col(date_col).alias("ds"), F.col(value_col).cast("double").alias("y")) \
        .filter(F.col("y").isNotNull() & F.col("ds").isNotNull()).withColumns({"x": _x("ds"), "dow": _dow("ds")})
    trend = _trend(obs, "y")
    week = _weekday(obs, trend, "y")
    adjusted = obs.join(week, ["series_key", "dow"], "left").withColumn("y_adj", F.col("y") - F.coalesce("effect", F.lit(0.0)))
    trend = _trend(adjusted.drop("effect"), "y_adj")
    week = _weekday(obs, trend, "y")
    fitted = obs.join(trend, "series_key").join(week, ["series_key", "dow"], "left").withColumn(
        "res", F.col("y") - F.col("intercept") - F.col("slope") * F.col("x") - F.coalesce("effect", F.lit(0.0)))
    stats = fitted.groupBy("series_key").agg(
        F.coalesce(F.stddev_samp("res"), F.lit(0.0)).alias("sigma"), F.max("ds").alias("last_date"),
        F.count(F.lit(1)).alias("n_obs"))
    effects = week.groupBy("series_key").agg(F.map_from_entries(F.collect_list(F.struct("dow", "effect"))).alias("m"))
    model = trend.join(stats, "series_key").join(effects, "series_key", "left")
    return model.select(
        "series_key", "intercept", "slope",
        F.transform(F.sequence(F.lit(0), F.lit(6)), lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0))).alias("weekday_effect"),
        "sigma", "last_date", "n_obs")


def forecast_columns() -> list[Column]:
    """forecast, lower and upper for the date ``ds`` of rows that hold their series' model."""
    point = (F.col("intercept") + F.col("slope") * _x("ds") + F.element_at(F.col("weekday_effect"), _dow("ds") + 1))
    return [point.alias("forecast"), (point - Z95 * F.col("sigma")).alias("lower"), (point + Z95 * F.col("sigma")).alias("upper")]


def predict(model: DataFrame, horizon: int = 10) -> DataFrame:
    """Forecast the ``horizon`` days after each series' last observed date, with 95% bounds."""
    days = model.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "ds", F.date_add(F.col("last_date"), F.col("h")))
    return days.select("series_key", "ds", *forecast_columns())


def backtest(series: DataFrame, horizon: int = 10, folds: int = 3) -> DataFrame:
    """Forecasts of days held out, each from a model of the days before them only.

    Fold 1 holds out the last ``horizon`` calendar days of a series, fold 2 those before, and so on.
    Each series and fold is a series of its own for the fit, so all are fitted in one pass. Returns
    series_key, fold, ds, actual, forecast, lower and upper; forecasts are null with fewer than two
    earlier days.
    """
    observed = series.where(F.col("total_quantity").isNotNull() & F.col("ship_date").isNotNull())
    last = observed.groupBy("series_key").agg(F.max("ship_date").alias("last"))
    placed = observed.join(last, "series_key").withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds)))).select(
        F.struct("series_key", "fold").alias("key"), F.col("ship_date").alias("ds"), F.col("total_quantity").alias("actual"),
        F.date_sub("last", F.col("fold") * F.lit(horizon)).alias("known"))
    models = fit(placed.where("ds <= known"), "key", "ds", "actual").where("n_obs >= 2")
    held_out = placed.where(F.col("ds").between(F.date_add("known", 1), F.date_add("known", horizon)))
    return held_out.join(models, held_out["key"] == models["series_key"], "left").select(
        "key.series_key", "key.fold", "ds", "actual", *forecast_columns())


def forecast_accuracy(tested: DataFrame) -> DataFrame:
    """Mean absolute error and the share of days within the interval, per series."""
    within = F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")
    return tested.where("forecast is not null").groupBy("series_key").agg(
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mean_absolute_error"), F.avg(within).alias("interval_coverage"))
