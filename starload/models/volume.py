"""Forecast daily posting volume per job board, to size loads and detect missing deliveries.

Most boards have too little data to model individually, so trend and weekly seasonality are fitted on
total market volume. The forecast is then allocated to each board by its recent market share.
"""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    expr,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from starload.functions.times import utc_date
from starload.postings.dataset import read_table
from starload.scratch import materialize

FORECAST_START_DATE = date(2023, 12, 4)
HORIZON_DAYS = 28
HALF_LIFE_DAYS = 90
MIN_DAYS_FOR_TREND = 56


def _recency_weight(offset):
    """Return the exponential decay weight for a negative day offset from the forecast start date."""
    return 2.0 ** (offset / HALF_LIFE_DAYS)


def _forecast_daily_totals(totals: Mapping[int, int], horizon: int) -> list[float]:
    """Extrapolate daily totals, keyed by negative day offset, as a linear trend times day-of-week factors."""
    past_offsets = np.arange(min(totals), 0)
    counts = np.array([totals.get(offset, 0) for offset in past_offsets], dtype=float)
    weights = _recency_weight(past_offsets - past_offsets[-1])
    degree = 1 if len(past_offsets) >= MIN_DAYS_FOR_TREND else 0
    trend = np.polynomial.Polynomial(
        np.polynomial.polynomial.polyfit(past_offsets, counts, degree, w=weights**0.5)
    )
    observed = np.bincount(past_offsets % 7, weights * counts, 7)
    expected = np.bincount(past_offsets % 7, weights * trend(past_offsets).clip(0), 7)
    weekday_factors = np.divide(observed, expected, out=np.ones(7), where=expected > 0)
    future_offsets = np.arange(horizon)
    return (
        trend(future_offsets).clip(0) * weekday_factors[future_offsets % 7]
    ).tolist()


def forecast_volumes(
    facts: DataFrame,
    start_date: date = FORECAST_START_DATE,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return daily `forecast` and `actual` counts over the horizon for each board seen before `start_date`."""
    daily_counts = materialize(
        facts.dropna(subset=["via_id", "timestamp"])
        .groupBy("via_id", utc_date(col("timestamp")).alias("day"))
        .agg(F.count("*").alias("actual"))
    )
    history = daily_counts.withColumn(
        "offset", date_diff("day", lit(start_date))
    ).filter("offset < 0")
    totals = dict(history.groupBy("offset").agg(F.sum("actual")).collect())
    market_forecast = (
        _forecast_daily_totals(totals, horizon) if totals else [0.0] * horizon
    )
    weighted_total = sum(
        _recency_weight(offset) * count for offset, count in sorted(totals.items())
    )

    market_share = try_divide(
        F.sum(_recency_weight(col("offset")) * col("actual")), lit(weighted_total)
    )
    forecasts = (
        history.groupBy("via_id")
        .agg(zeroifnull(market_share).alias("share"))
        .select("*", posexplode(lit(market_forecast)).alias("ahead", "market"))
        .select(
            "via_id",
            date_add(lit(start_date), "ahead").alias("day"),
            expr("share * market AS forecast"),
        )
    )
    actuals = daily_counts.filter(
        col("day").between(start_date, start_date + timedelta(horizon - 1))
    )
    return forecasts.join(actuals, ["via_id", "day"], "left").fillna(0, ["actual"])


def posting_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's forecast and actual posting volumes for the last four weeks of 2023."""
    return forecast_volumes(read_table(spark, data_dir, "fact_job"))
