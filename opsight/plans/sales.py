"""Named queries over shipped line items: daily quantity series and their forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsight.operators import forecast as FC
from opsight.session import data_path
from opsight.sources.tables import read_table, write_table


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped quantity per ship date, overall ('ALL') and per return flag."""
    return FC.daily_series(read_table(spark, tables_dir, "lineitem"))


DAILY_SALES_SQL = """SELECT CASE WHEN GROUPING(l_returnflag) = 1 THEN 'ALL' ELSE l_returnflag END AS series_key,
  CAST(l_shipdate AS DATE) AS ship_date, CAST(sum(l_quantity) AS DOUBLE) AS total_quantity
FROM lineitem WHERE l_shipdate IS NOT NULL
GROUP BY GROUPING SETS ((CAST(l_shipdate AS DATE)), (CAST(l_shipdate AS DATE), l_returnflag))
HAVING GROUPING(l_returnflag) = 1 OR l_returnflag IS NOT NULL"""


def forecast_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit every daily series and store the model table (it predicts any horizon)."""
    path = data_path(spark, tables_dir, "sales", "forecast_model")
    write_table(FC.fit(daily_sales(spark, tables_dir)), path)
    return spark.read.parquet(path)


def daily_sales_forecast(spark: SparkSession, tables_dir: str, horizon: int = 10) -> DataFrame:
    """The next ``horizon`` days of every series with 95% intervals."""
    return FC.predict(forecast_fit(spark, tables_dir), horizon)


def daily_sales_backtest(spark: SparkSession, tables_dir: str, horizon: int = 10, folds: int = 3) -> DataFrame:
    """Forecasts of held-out days beside what was sold; the accuracy of each series is stored with them."""
    path = data_path(spark, tables_dir, "sales", "backtest")
    write_table(FC.backtest(daily_sales(spark, tables_dir), horizon, folds), f"{path}/days")
    tested = spark.read.parquet(f"{path}/days")
    write_table(FC.forecast_accuracy(tested), f"{path}/accuracy")
    return tested
