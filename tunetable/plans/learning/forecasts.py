"""Forecast daily additions per artist as the artist's recent share of additions times the forecast total."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetable.functions.times import utc_date
from tunetable.plans.events.filters import additions
from tunetable.sources.scratch import materialize

DAYS_PER_WEEK = 7

# Half-life in days of the sample weights used to fit weekly seasonality and trend to the full history of totals.
SEASONALITY_HALF_LIFE = 16 * DAYS_PER_WEEK

# A day with a log-scale residual of this size gets half weight in the next iteration of the fit.
RESIDUAL_SCALE = 0.3


def _forecast_daily_totals(
    totals: Mapping[date, float], forecast_dates: Sequence[date]
) -> list[float]:
    """Forecast totals by robust log-linear regression on weekday and time, capped at twice the observed maximum."""
    if not totals:
        return [0.0] * len(forecast_dates)
    train_dates = sorted(totals)

    def build_design_matrix(dates: Sequence[date]) -> np.ndarray:
        return np.array(
            [
                [
                    1,
                    *np.eye(DAYS_PER_WEEK)[day.weekday()],
                    (day - train_dates[-1]).days / 30,
                ]
                for day in dates
            ]
        )

    log_totals = np.log([totals[day] for day in train_dates])
    design = build_design_matrix(train_dates)
    weights = recency = 0.5 ** np.array(
        [(train_dates[-1] - day).days / SEASONALITY_HALF_LIFE for day in train_dates]
    )
    ridge = np.diag([0.0] + [0.1] * (DAYS_PER_WEEK + 1))
    for _ in range(5):
        coefficients = np.linalg.solve(
            design.T * weights @ design + ridge, design.T * weights @ log_totals
        )
        weights = recency / (
            1 + ((log_totals - design @ coefficients) / RESIDUAL_SCALE) ** 2
        )
    return np.exp(
        np.minimum(
            build_design_matrix(forecast_dates) @ coefficients,
            log_totals.max() + np.log(2),
        )
    ).tolist()


def _compute_daily_counts(events: DataFrame, first_day: date) -> DataFrame:
    """Return each artist's daily `count` and, for dates before `first_day`, the outlier-damped count `lasting`.

    Spikes come from short-lived trends or redelivered events and have little predictive value, so counts above three
    times the artist's third-highest count are damped logarithmically. Artists with under three days are not damped.
    """
    daily_counts = (
        additions(events)
        .groupBy("artist_id", utc_date("added_at").alias("date"))
        .count()
    )
    past_count = F.when(F.col("date") < F.lit(first_day), F.col("count"))
    artist_window = Window.partitionBy("artist_id").orderBy(past_count.desc())
    threshold = 3 * F.nth_value(past_count, 3).over(
        artist_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return daily_counts.withColumn(
        "lasting",
        F.when(
            past_count > threshold, threshold * (1 + F.ln(past_count / threshold))
        ).otherwise(past_count),
    )


def forecast_week(
    events: DataFrame, first_day: date, half_life_days: float = 14
) -> DataFrame:
    """Return a daily `forecast` for the week starting on `first_day`, for each artist with earlier additions.

    Artist shares use exponential decay with a half-life of `half_life_days`. Days with no additions at all are treated
    as outages and ignored. `actual` and `last_week` hold the counts for the forecast date and for one week earlier.
    """
    daily_counts = materialize(_compute_daily_counts(events, first_day))
    totals = dict(
        daily_counts.filter("lasting IS NOT NULL")
        .groupBy("date")
        .sum("lasting")
        .collect()
    )
    # Measure age from the last observed date so that the weights cannot all underflow to zero.
    last_date = max(totals, default=first_day)
    weighted_total = sum(
        0.5 ** ((last_date - day).days / half_life_days) * total
        for day, total in totals.items()
    )
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last_date), "date") / half_life_days)

    offset = F.datediff("date", F.lit(first_day))
    two_week_counts = [
        F.sum(F.when(offset == day, F.col("count")).otherwise(0))
        for day in range(-DAYS_PER_WEEK, DAYS_PER_WEEK)
    ]
    artist_stats = daily_counts.groupBy("artist_id").agg(
        F.try_divide(F.sum(weight * F.col("lasting")), F.lit(weighted_total)).alias(
            "share"
        ),
        F.array(*two_week_counts).alias("counts"),
    )
    forecast_dates = [first_day + timedelta(days=i) for i in range(DAYS_PER_WEEK)]
    daily_forecasts = [
        F.struct(
            F.lit(day).alias("date"),
            F.col("counts")[DAYS_PER_WEEK + i].alias("actual"),
            F.col("counts")[i].alias("last_week"),
            (F.col("share") * total).alias("forecast"),
        )
        for i, (day, total) in enumerate(
            zip(forecast_dates, _forecast_daily_totals(totals, forecast_dates))
        )
    ]
    return artist_stats.filter("share IS NOT NULL").select(
        "artist_id", F.inline(F.array(*daily_forecasts))
    )


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors of the forecast and of a naive baseline that repeats last week."""
    return forecasts.selectExpr(
        "sum(pow(forecast - actual, 2)) AS squared_error",
        "sum(pow(last_week - actual, 2)) AS last_week_squared_error",
    )
