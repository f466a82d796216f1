"""Detect incidents with unusual combinations of field values."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    inline,
    lit,
    log2,
    struct,
    when,
)

from tocsin.functions.casualties import casualties
from tocsin.functions.coercion import or_zero
from tocsin.functions.labels import normalize_label, is_known_label
from tocsin.operators.skew import lookup_join, with_group_totals
from tocsin.scratch import materialize


class ConditionalFeature(NamedTuple):
    """A feature measuring the rarity of the ``value`` field conditional on the ``given`` field."""

    name: str
    value: str
    given: str


CONDITIONAL_FEATURES = (
    ConditionalFeature("region_for_country", "region_txt", "country_txt"),
    ConditionalFeature("attack_for_country", "attacktype1_txt", "country_txt"),
    ConditionalFeature("weapon_for_attack", "weaptype1_txt", "attacktype1_txt"),
    ConditionalFeature("target_for_attack", "targtype1_txt", "attacktype1_txt"),
    ConditionalFeature("casualties_for_attack", "magnitude", "attacktype1_txt"),
    ConditionalFeature("country_for_group", "country_txt", "gname"),
)
_TYPE_FIELDS = ("attacktype1_txt", "targtype1_txt", "weaptype1_txt")
_LABEL_FIELDS = ("region_txt", "country_txt", *_TYPE_FIELDS, "gname")


def _with_features(documents: DataFrame) -> DataFrame:
    """Add a ``facts`` struct of normalized known labels and the log2 casualty bucket."""
    is_negative = (col("nkill") < 0) | (col("nwound") < 0)
    magnitude = when(is_negative, "negative").otherwise(
        floor(log2(casualties() + 1)).cast("string")
    )
    labels = [
        when(is_known_label(field), normalize_label(field)).alias(field)
        for field in _LABEL_FIELDS
    ]
    return documents.select(
        "eventid",
        *_LABEL_FIELDS,
        casualties().alias("casualties"),
        struct(*labels, magnitude.alias("magnitude")).alias("facts"),
    )


def _compute_excess_surprisal(incidents: DataFrame) -> DataFrame:
    """Compute the surprisal in excess of the entropy, in bits, per (aspect, given, value)."""
    pairs = [
        struct(
            lit(feature.name).alias("aspect"),
            col("facts")[feature.given].alias("given"),
            col("facts")[feature.value].alias("value"),
        )
        for feature in CONDITIONAL_FEATURES
    ]
    counts = materialize(
        incidents.select(inline(array(*pairs)))
        .dropna()
        .groupBy("aspect", "given", "value")
        .agg(count("*").alias("n"), (count("*") * log2(count("*"))).alias("n_bits")),
        "pair-counts",
    )
    totals = {"all_n": (F.sum, "n"), "all_bits": (F.sum, "n_bits")}
    # Surprisal, log2(all_n / n), minus entropy, log2(all_n) - all_bits / all_n.
    excess = col("all_bits") / col("all_n") - log2("n")
    return (
        with_group_totals(counts, ["aspect", "given"], "value", totals)
        .select("aspect", "given", "value", F.round(excess, 6).alias("bits"))
        .filter(col("bits") > 0)
    )


def score_anomalies(documents: DataFrame) -> DataFrame:
    """Return each incident's anomaly ``score`` and top contributing feature, ``main_reason``.

    Each feature contributes its value's surprisal above the entropy of its conditional
    distribution, in bits. A rare pair therefore scores low where values vary widely and high
    where they are nearly constant. Unknown values contribute nothing.
    """
    scored = _with_features(documents)
    excess_surprisal = materialize(_compute_excess_surprisal(scored), "surprises")
    for feature in CONDITIONAL_FEATURES:
        join_keys = {
            "given": col("facts")[feature.given],
            "value": col("facts")[feature.value],
        }
        feature_scores = excess_surprisal.filter(col("aspect") == feature.name).select(
            *join_keys, col("bits").alias(feature.name)
        )
        scored = lookup_join(
            scored.withColumns(join_keys), feature_scores, list(join_keys), "left"
        )
    feature_names = [feature.name for feature in CONDITIONAL_FEATURES]
    reasons = [
        when(col(name) == greatest(*feature_names), name) for name in feature_names
    ]
    return scored.select(
        "eventid",
        F.round(sum(map(or_zero, feature_names)), 6).alias("score"),
        coalesce(*reasons).alias("main_reason"),
        *_LABEL_FIELDS,
        "casualties",
    )


def unusual_incidents(documents: DataFrame, min_bits: float = 10.0) -> DataFrame:
    """Return the incidents scoring at least ``min_bits`` for review, highest score first.

    At 10 bits, a combination of values is about 1,000 times less likely than a typical one.
    """
    anomalies = materialize(
        score_anomalies(documents).filter(col("score") >= min_bits), "unusual"
    )
    return anomalies.orderBy(desc("score"), "eventid")
