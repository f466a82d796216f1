"""Approximate aggregates and samples for a store too large for exact queries.

The estimates come from mergeable sketches, so only a few kilobytes per task are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tocsin.frames import create_single_row_df
from tocsin.functions.casualties import casualties, severity_level
from tocsin.functions.coercion import or_zero
from tocsin.operators.ranking import top_per_group

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# This many counters keep the frequency error below 0.03% of the total.
_FREQUENCY_COUNTERS = 10_000


def approx_distinct_counts(documents: DataFrame) -> DataFrame:
    """Estimate distinct countries, cities and groups per year, and overall under a null year."""
    fields = {"countries": "country_txt", "cities": "city", "group_names": "gname"}

    def build_sketch(field: str) -> Column:
        # Hash the values first, as the HLL sketch ignores empty strings.
        hashed = when(col(field).isNotNull(), xxhash64(field))
        return hll_sketch_agg(hashed, _HLL_LOG_REGISTERS)

    yearly_sketches = documents.groupBy("iyear").agg(
        count("*").alias("incidents"),
        *[build_sketch(field).alias(name) for name, field in fields.items()],
    )
    rollup_keys = array_distinct(array("iyear", lit(None)))
    return (
        yearly_sketches.withColumn("iyear", explode(rollup_keys))
        .unionByName(
            create_single_row_df(documents.sparkSession, incidents=0),
            allowMissingColumns=True,
        )
        .groupBy("iyear")
        .agg(
            F.sum("incidents").alias("incidents"),
            *[
                or_zero(hll_sketch_estimate(hll_union_agg(name))).alias(name)
                for name in fields
            ],
        )
    )


def approx_casualty_percentiles(documents: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of known casualties per attack type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        documents.select("attacktype1_txt", casualties().alias("toll"))
        .dropna()
        .groupBy("attacktype1_txt")
        .agg(
            count("*").alias("n"),
            percentile_approx(
                "toll", list(quantiles.values()), _PERCENTILE_ACCURACY
            ).alias("cuts"),
            F.max("toll").alias("max_casualties"),
        )
        .select(
            "attacktype1_txt",
            "n",
            *[get("cuts", index).alias(name) for index, name in enumerate(quantiles)],
            "max_casualties",
        )
    )


def approx_frequent_values(
    documents: DataFrame,
    fields: Sequence[str] = ("city", "provstate", "gname"),
    min_share: float = 0.005,
) -> DataFrame:
    """Estimate counts for each field's values with a relative frequency of at least ``min_share``.

    The threshold is set slightly lower, so that estimation error cannot cause false negatives.
    """
    threshold = min_share - 0.0005
    if threshold * _FREQUENCY_COUNTERS < 1:
        raise ValueError(f"a share of {min_share} is below the counting error")
    top_k = expr(
        f"approx_top_k(value, {math.ceil(1 / threshold)}, {_FREQUENCY_COUNTERS})"
    )
    return (
        documents.unpivot([], list(fields), "field", "value")
        .dropna(subset="value")
        .groupBy("field")
        .agg(top_k.alias("top"), count("*").alias("total"))
        .select("field", inline("top").alias("bucket_key", "estimate"), "total")
        .filter(col("estimate") >= threshold * col("total"))
    )


def stratified_preview_sample(
    documents: DataFrame, per_stratum: int = 25, seed: int = 7
) -> DataFrame:
    """Sample up to ``per_stratum`` incidents per region and severity level, with sampling weights.

    Rows are ranked by a hash of the id, so the sample is independent of row order and partitioning.
    """
    stratum = struct("region_txt", severity_level(casualties()).alias("severity_level"))
    incidents = documents.select("eventid", stratum.alias("stratum"))
    sample_hash = xxhash64(lit(seed), "eventid")
    sampled = top_per_group(
        incidents, ["stratum"], [sample_hash, "eventid"], per_stratum
    )
    stratum_sizes = incidents.groupBy("stratum").agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sampled.join(stratum_sizes, "stratum").select(
        "eventid", "stratum.*", "stratum_size", weight.alias("weight")
    )
