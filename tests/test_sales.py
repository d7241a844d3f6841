"""Daily series against reference SQL; the forecaster recovers a planted trend and weekly pattern."""

import datetime as dt

from pyspark.sql import functions as F

from opsight.operators import forecast as FC
from opsight.plans import sales as Q
from tests.conftest import assert_same


def test_daily_sales_matches_reference_sql(spark, odd_dir):
    assert_same(Q.daily_sales(spark, odd_dir), odd_dir, Q.DAILY_SALES_SQL)


def test_planted_trend_and_week_are_recovered(spark):
    week = [5.0, -3.0, 0.0, 8.0, -4.0, 2.0, -8.0]
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(200):
        if i % 11 == 3:
            continue  # gaps are missing days, not zeros
        d = start + dt.timedelta(days=i)
        rows.append(("S", d, 100.0 + 2.0 * i + week[(d.isoweekday() % 7)]))
    series = spark.createDataFrame(rows, "series_key string, ship_date date, total_quantity double")
    out = FC.predict(FC.fit(series), 10).orderBy("ds").collect()
    assert len(out) == 10
    last = max(r[1] for r in rows)
    for j, r in enumerate(out):
        d = last + dt.timedelta(days=j + 1)
        truth = 100.0 + 2.0 * (d - start).days + week[d.isoweekday() % 7]
        assert r.ds == d
        assert abs(r.forecast - truth) <= 0.05 * truth
        assert r.lower <= r.forecast <= r.upper


def test_forecast_has_horizon_rows_per_series(spark, odd_dir):
    out = Q.daily_sales_forecast(spark, odd_dir)
    per = {r[0]: r[1] for r in out.groupBy("series_key").count().collect()}
    series = {r[0] for r in Q.daily_sales(spark, odd_dir).select("series_key").distinct().collect()}
    assert set(per) == series and set(per.values()) == {10}
    assert out.filter(~((F.col("lower") <= F.col("forecast")) & (F.col("forecast") <= F.col("upper")))).count() == 0
