"""Calendars of every frequency, bins from a series' first day, and generators on calendars with gaps."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators.resample import Fill, resample
from panelcast.plans import daily, synthetic_data
from panelcast.sources.tables import load_holidays, read_table


def test_every_frequency_lists_its_points(spark, sf0001):
    end = read_table(spark, sf0001, "market_returns").agg(F.max("date")).first()[0]
    found = daily.frequency_calendars(spark, sf0001).toPandas()
    pandas_names = {"2D": "2D", "7H": "7h", "90min": "90min", "5000S": "5000s", "M": "ME", "Q": "QE", "A": "YE", "AS": "YS", "BM": "BME"}
    assert set(found["frequency"]) == set(daily.FREQUENCIES)
    for name, points in found.groupby("frequency"):
        want = pd.date_range("2000-01-01", str(end)[:10], freq=pandas_names.get(name, name))
        assert list(points["date"].sort_values()) == list(want), name


@pytest.mark.parametrize("freq,hours", [("2D", 48), ("7h", 7)])
def test_odd_widths_start_on_each_first_day(spark, freq, hours):
    times = [(1, dt.datetime(2023, 2, 15, 9)), (1, dt.datetime(2023, 2, 19, 8)), (2, dt.datetime(2023, 2, 16, 23)), (2, dt.datetime(2023, 2, 18))]
    df = spark.createDataFrame([(k, t, 1.0) for k, t in times], "companyid long, ts timestamp_ntz, returns double")
    found = resample(df, freq, Fill.ZERO, time_col="ts").toPandas()
    for company, rows in found.groupby("companyid"):
        own = pd.Series(1.0, [t for k, t in times if k == company])
        want = own.resample(f"{hours}h", origin="start_day").sum()
        assert dict(zip(rows["ts"], rows["returns"])) == dict(want.items())


def test_generated_rows_keep_to_open_days(spark, sf0001):
    found = synthetic_data.generate_on_open_days(spark, sf0001, n_companies=5, n_dates=300)
    holidays = load_holidays(spark, sf0001).select(F.col("holiday").alias("date"))
    market = read_table(spark, sf0001, "market_returns").select("date")
    assert found.count() == found.select("companyid", "date").distinct().count() == 1500
    assert found.join(holidays, "date").isEmpty() and found.join(market, "date", "left_anti").isEmpty()
