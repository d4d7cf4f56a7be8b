"""Predict the probability that a track added to a playlist is removed within a week."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.functions.numbers import clamp
from tunetable.functions.times import MICROS_PER_DAY, timestamp_literal, time_bucket
from tunetable.operators.joins import lookup
from tunetable.operators.ordering import global_window
from tunetable.plans.events.filters import MEMBERSHIP_KEY, REMOVE, additions, has_energy
from tunetable.plans.learning.estimators import assemble_features, linear_score
from tunetable.sources.scratch import materialize

WEEK = 7 * MICROS_PER_DAY

RECENT_REMOVALS = {"playlist_id": "playlist_removals", "track_id": "track_removals"}

# Predicted probabilities are clamped to stay at least this far from 0 and 1.
MIN_PROBABILITY = 1e-4


def label_additions(events: DataFrame) -> DataFrame:
    """Deduplicate additions and label them `removed_early` if the track is removed within a week.

    Removals are aggregated to the first and last per weekly bucket. An addition only needs the last in its own
    bucket and the first in the next, which avoids joining it to every removal of its track.
    """
    week = time_bucket("added_at", WEEK)
    distinct_additions = (
        additions(events)
        .groupBy(*MEMBERSHIP_KEY, "added_at")
        .agg(
            F.max("popularity").alias("popularity"),
            F.max(F.when(has_energy(), F.col("energy"))).alias("energy"),
        )
    )
    removals = (
        events.filter(F.col("action") == REMOVE)
        .select(
            *MEMBERSHIP_KEY,
            "added_at",
            F.posexplode(F.array(week, week - 1)).alias("weeks_ahead", "week"),
        )
        .groupBy(*MEMBERSHIP_KEY, "week")
        .agg(
            F.expr("max(if(weeks_ahead = 0, added_at, NULL)) AS last_this_week"),
            F.expr("min(if(weeks_ahead = 1, added_at, NULL)) AS first_next_week"),
        )
    )
    is_removed_early = f"last_this_week >= added_at OR unix_micros(first_next_week) - unix_micros(added_at) <= {WEEK}"
    return lookup(
        distinct_additions.withColumn("week", week),
        removals,
        [*MEMBERSHIP_KEY, "week"],
        "left",
    ).selectExpr(
        *distinct_additions.columns, f"({is_removed_early}) IS TRUE AS removed_early"
    )


def _with_recent_removals(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add playlist and track removal counts from the weekly bucket preceding each addition's bucket."""
    week = time_bucket("added_at", WEEK)
    df = df.withColumn("week", week)
    for key, count_col in RECENT_REMOVALS.items():
        grouped_removals = events.filter(F.col("action") == REMOVE).groupBy(
            key, (week + 1).alias("week")
        )
        df = lookup(
            df,
            grouped_removals.agg(F.count("*").alias(count_col)),
            [key, "week"],
            "left",
        ).fillna(0, [count_col])
    return df


def _build_features() -> list[Column]:
    """Build features: popularity and energy (zeroed and flagged if null or out of range) and log removal counts."""
    popularity = F.when(F.col("popularity").between(0, 100), F.col("popularity") / 100)
    energy = F.when(F.col("energy") <= 1, F.col("energy").cast("double"))
    return [
        *[F.coalesce(feature, F.lit(0.0)) for feature in (popularity, energy)],
        *[feature.isNull().cast("double") for feature in (popularity, energy)],
        *map(F.log1p, RECENT_REMOVALS.values()),
    ]


def _fit(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability column, or a smoothed constant without both classes."""
    num_rows, num_positives = train_df.agg(
        F.count("*"), F.count_if("removed_early")
    ).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    examples = train_df.select(
        assemble_features(_build_features()),
        F.col("removed_early").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / num_rows, tol=1e-5).fit(examples)
    return 1 / (1 + F.exp(-linear_score(model, _build_features())))


def predict(
    events: DataFrame, train_before: datetime, start: datetime, end: datetime
) -> DataFrame:
    """Train on additions before `train_before`, and predict a removal `probability` for those in [`start`, `end`).

    `start` should be at least a week after `train_before`, so that every training label is known by then.
    """
    labelled = materialize(_with_recent_removals(label_additions(events), events))
    raw_probability = _fit(
        labelled.filter(F.col("added_at") < timestamp_literal(train_before))
    )
    probability = clamp(raw_probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    return labelled.filter(
        (F.col("added_at") >= timestamp_literal(start))
        & (F.col("added_at") < timestamp_literal(end))
    ).select(
        *MEMBERSHIP_KEY, "added_at", "removed_early", probability.alias("probability")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean log loss and ROC AUC. The AUC is approximated using 100,000 probability bins."""
    bins = predictions.groupBy(
        F.floor(F.col("probability") * 100_000).alias("bin")
    ).agg(
        F.expr("double(count_if(removed_early)) AS removed"),
        F.expr("double(count_if(NOT removed_early)) AS kept"),
        F.expr("-sum(ln(if(removed_early, probability, 1 - probability))) AS loss"),
    )
    negatives_below = F.sum("kept").over(global_window(["bin"])) - F.col("kept") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "sum(loss) / sum(removed + kept) AS log_loss",
        "try_divide(sum(removed * outranked), sum(removed) * sum(kept)) AS area_under_roc",
    )
