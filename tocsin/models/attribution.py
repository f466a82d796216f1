"""Predict the most likely known group for an unattributed incident.

The number of groups grows with the data, so the model is a set of tables and scoring is a join.
It is naive Bayes: a group's prior *weight* is its activity in the incident's *context* (country
and period; the ``setting`` column), multiplied by its *lift* for the attack and target types.

A prediction is a statistical lead for an analyst, not evidence of responsibility.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from tocsin.functions.aggregates import weighted_mode
from tocsin.functions.coercion import null_to_empty, or_zero
from tocsin.functions.dates import known_year
from tocsin.functions.labels import normalize_label, is_known_label
from tocsin.models.training import PREDICTION_SCHEMA, split_examples
from tocsin.operators.ranking import top_per_group
from tocsin.operators.skew import lookup_join, with_group_totals
from tocsin.scratch import materialize
from tocsin.session import shuffle_partitions

HOLDOUT_MONTHS = (6, 12)

_CATEGORICAL_FEATURES = ("attacktype1_txt", "targtype1_txt")
_PROFILE_FIELDS = ("region_txt", "country_txt", "period", *_CATEGORICAL_FEATURES)

_PERIOD_YEARS = 3
_UNKNOWN_PERIOD = 0
# Activity also counts towards this many periods on either side, with linearly decaying weight.
_NEARBY_PERIODS = 4
# A group's lift is shrunk halfway towards 1 at this many incidents, and scales a score up or down
# by at most this factor per feature.
_SMOOTHING_INCIDENTS = 30
_MAX_LIFT = 8.0


def _select_profiles(documents: DataFrame) -> DataFrame:
    """Select the model's input columns with nulls filled, and the group label as ``actual``."""
    label_fields = [field for field in _PROFILE_FIELDS if field != "period"]
    return documents.select(
        "eventid",
        "imonth",
        when(is_known_label("gname"), col("gname")).alias("actual"),
        coalesce(floor(known_year() / _PERIOD_YEARS), lit(_UNKNOWN_PERIOD)).alias(
            "period"
        ),
        *[null_to_empty(normalize_label(field)).alias(field) for field in label_fields],
    )


def _backoff_contexts(period: Column) -> list[Column]:
    """Return the context keys, most specific first: country and period, country, region, world."""
    return [
        concat_ws(":", lit("period"), period, "country_txt"),
        concat(lit("country:"), "country_txt"),
        concat(lit("region:"), "region_txt"),
        lit("world"),
    ]


def _select_candidate_groups(train_counts: DataFrame) -> DataFrame:
    """Return each context's candidate groups with their weight and size, and its total weight.

    Lift is bounded, so a group far enough below the highest weight can never rank first. Pruning
    such groups does not change any prediction. They count towards ``confidence`` with a lift of 1,
    so that value is approximate.
    """

    def weighted_context(context: Column, decay: float) -> Column:
        return struct(context.alias("setting"), (col("count") * decay).alias("weight"))

    period = col("period")
    contributions = [
        weighted_context(
            _backoff_contexts(period + offset)[0],
            1 - abs(offset) / (_NEARBY_PERIODS + 1),
        )
        for offset in range(-_NEARBY_PERIODS, _NEARBY_PERIODS + 1)
    ] + [weighted_context(context, 1.0) for context in _backoff_contexts(period)[1:]]
    weights = (
        train_counts.groupBy("gname", "region_txt", "country_txt", "period")
        .agg(F.sum("count").alias("count"))
        .select("gname", inline(array(*contributions)))
        .groupBy("setting", "gname")
        .agg(F.round(F.sum("weight"), 3).alias("weight"))
    )
    totals = {"leader": (F.max, "weight"), "all_weight": (F.sum, "weight")}
    max_lift_ratio = _MAX_LIFT ** (2 * len(_CATEGORICAL_FEATURES))
    with_totals = with_group_totals(weights, ["setting"], "gname", totals)
    candidates = with_totals.filter(
        col("weight") * max_lift_ratio >= col("leader")
    ).drop("leader")
    return candidates.join(
        train_counts.groupBy("gname").agg(F.sum("count").alias("size")), "gname"
    )


def _compute_feature_evidence(train_counts: DataFrame) -> DataFrame:
    """Count incidents per group and feature value, divided by the value's overall frequency.

    For a group that follows the overall distribution, this ``evidence`` equals its incident count.
    """
    counts = (
        train_counts.unpivot(
            ["gname", "count"], list(_CATEGORICAL_FEATURES), "trait", "value"
        )
        .groupBy("gname", "trait", "value")
        .agg(F.sum("count").alias("n"))
    )
    total_incidents = train_counts.agg(F.sum("count")).scalar()
    with_totals = with_group_totals(
        counts, ["trait", "value"], "gname", {"at_large": (F.sum, "n")}
    )
    evidence = col("n") / col("at_large") * total_incidents
    return with_totals.select("gname", "trait", "value", evidence.alias("evidence"))


def _smoothed_lift() -> Column:
    """Return a value's in-group to overall frequency ratio, shrunk towards 1 for small groups."""
    lift = (or_zero("evidence") + _SMOOTHING_INCIDENTS) / (
        col("size") + _SMOOTHING_INCIDENTS
    )
    return least(greatest(lift, lit(1 / _MAX_LIFT)), lit(_MAX_LIFT))


def _predict_groups(
    profiles: DataFrame, candidates: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Predict the top group per distinct profile, in the most specific context with candidates."""
    contexts = posexplode(array(*_backoff_contexts(col("period")))).alias(
        "breadth", "setting"
    )
    candidate_contexts = materialize(
        candidates.select("setting").distinct(), "settings"
    )
    matched = lookup_join(
        profiles.select("*", contexts), candidate_contexts, ["setting"]
    )
    # There are few profiles but each joins to many groups, so repartition them across all tasks.
    repartitioned = matched.repartition(
        shuffle_partitions(profiles.sparkSession), *_PROFILE_FIELDS
    )
    most_specific = top_per_group(repartitioned, _PROFILE_FIELDS, ["breadth"], 1)
    scored = lookup_join(most_specific, candidates, ["setting"]).withColumn(
        "score", col("weight")
    )
    for feature in _CATEGORICAL_FEATURES:
        feature_evidence = evidence.filter(col("trait") == feature).select(
            "gname", col("value").alias(feature), "evidence"
        )
        scored = lookup_join(scored, feature_evidence, ["gname", feature], "left")
        scored = scored.withColumn("score", col("score") * _smoothed_lift()).drop(
            "evidence"
        )
    pruned_weight = greatest(F.max("all_weight") - F.sum("weight"), lit(0.0))
    return scored.groupBy(*_PROFILE_FIELDS).agg(
        weighted_mode(col("gname"), col("score")).alias("predicted"),
        (F.max("score") / (F.sum("score") + pruned_weight)).alias("confidence"),
    )


def attribute_unknown_groups(documents: DataFrame) -> DataFrame:
    """Predict a group for every unattributed incident and for the holdout set.

    Attributed incidents from June and December are held out for evaluation, with their group in
    ``actual``. Returns an empty DataFrame if there is no training data.
    """
    train_condition = col("imonth").isNull() | ~col("imonth").isin(*HOLDOUT_MONTHS)
    train_df, scoring_df = split_examples(_select_profiles(documents), train_condition)
    train_counts = materialize(
        train_df.groupBy(*_PROFILE_FIELDS, col("actual").alias("gname")).count(), "seen"
    )
    predictions = _predict_groups(
        materialize(scoring_df.select(*_PROFILE_FIELDS).distinct(), "profiles"),
        materialize(_select_candidate_groups(train_counts), "contenders"),
        materialize(_compute_feature_evidence(train_counts), "habits"),
    )
    scored = lookup_join(
        scoring_df, materialize(predictions, "suggestions"), _PROFILE_FIELDS
    )
    return scored.select(*PREDICTION_SCHEMA.names)
