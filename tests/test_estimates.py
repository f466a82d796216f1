"""Test sketches against exact results and models against held-out incidents."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tests.builders import documents, make_point, collect_sorted_tuples
from tocsin.models import (
    anomalies,
    attack_type,
    attribution,
    casualties,
    centres,
    forecast,
    topics,
)
from tocsin.operators import sketches
from tocsin.sources.tables import load_documents


@pytest.fixture(scope="module")
def store(spark, data_dir):
    return load_documents(spark, data_dir)


@pytest.fixture(scope="module")
def truth(data_dir):
    pdf = pd.read_parquet(Path(data_dir, "incident_docs.parquet")).set_index("eventid")
    return pdf.assign(toll=pdf.nkill + pdf.nwound)


def is_known_label(labels):
    return labels.notna() & ~labels.str.strip(" ").str.lower().isin(["", "unknown"])


def to_unit_vectors(lat, lon):
    lat = np.radians(np.asarray(lat, float))
    lon = np.radians(np.asarray(lon, float))
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def test_approx_distinct_counts_are_within_tolerance(store, truth):
    result = sketches.approx_distinct_counts(store).collect()
    assert len(result) == truth.iyear.nunique() + 1
    for year, incidents, *estimates in result:
        rows = truth if year is None else truth[truth.iyear == year]
        assert incidents == len(rows)
        exact = rows[["country_txt", "city", "gname"]].nunique().tolist()
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_empty_string_counts_as_distinct_value(spark):
    result = sketches.approx_distinct_counts(documents(spark, {"city": ""}))
    assert collect_sorted_tuples(result) == [(None, 1, 0, 1, 0)]


def test_approx_percentiles_are_within_rank_tolerance(store, truth):
    non_null = truth.dropna(subset=["attacktype1_txt", "toll"])
    result = sketches.approx_casualty_percentiles(store).collect()
    assert len(result) == non_null.attacktype1_txt.nunique()
    for attack_label, n, *percentiles, maximum in result:
        casualty_counts = np.sort(
            non_null.toll[non_null.attacktype1_txt == attack_label]
        )
        assert (n, maximum) == (len(casualty_counts), casualty_counts[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert (
                np.abs(
                    np.flatnonzero(casualty_counts == estimate) + 1 - quantile * n
                ).min()
                <= 0.005 * n + 1
            )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    city_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 256 = 1 THEN 'rarer' ELSE string(id) END"
    docs = spark.range(400_000).selectExpr(f"{city_expr} AS city")
    [(_, value, estimate, total)] = collect_sorted_tuples(
        sketches.approx_frequent_values(docs, ["city"])
    )
    assert (value, total) == ("", 400_000)
    assert abs(estimate - 2000) <= 400


def test_stratified_sample_covers_every_stratum_uniformly(store, truth):
    sample_df = sketches.stratified_preview_sample(store)
    assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
        sketches.stratified_preview_sample(store.repartition(5))
    )
    sample = sample_df.toPandas().set_index("eventid")
    bands = [truth.toll == 0, truth.toll <= 10, truth.toll <= 50]
    levels = np.select(bands, ["Low", "Medium", "High"], "Critical")
    strata = (
        truth.assign(level=levels)
        .sort_index()
        .groupby(["region_txt", "level"], dropna=False)
    )
    assert len(sample) == strata.size().clip(upper=25).sum()
    assert (sample.stratum_size == strata.toll.transform("size")[sample.index]).all()
    assert sample.weight.sum() == pytest.approx(len(truth))
    assert (
        0.44
        < ((strata.cumcount()[sample.index] + 0.5) / sample.stratum_size).mean()
        < 0.56
    )


def test_location_clusters_are_compact_converged_and_deterministic(store, truth):
    clusters = centres.location_clusters(store)
    result = clusters.toPandas()
    assert sorted(result.cluster_no.unique()) == list(range(20))
    assert np.sqrt((result.distance_km**2).mean()) < 1000
    locations = pd.DataFrame(truth.location[result.eventid].tolist())
    points = to_unit_vectors(locations.lat, locations.lon)
    first_rows = result.groupby("cluster_no").first()
    centroids = to_unit_vectors(first_rows.centre_lat, first_rows.centre_lon)
    assert ((points @ centroids.T).argmax(axis=1) == result.cluster_no).all()
    for cluster_no, centroid in enumerate(centroids):
        vector_sum = points[result.cluster_no == cluster_no].sum(axis=0)
        assert (
            6371 * np.linalg.norm(vector_sum / np.linalg.norm(vector_sum) - centroid)
            < 50
        )
    repartitioned_clusters = centres.location_clusters(store.repartition(3))
    assert collect_sorted_tuples(
        repartitioned_clusters, "eventid", "cluster_no"
    ) == collect_sorted_tuples(clusters, "eventid", "cluster_no")


@pytest.mark.parametrize(("points", "clusters"), [(1, 1), (3, 3), (25, 20)])
def test_points_one_metre_apart_form_separate_clusters(spark, points, clusters):
    docs = documents(
        spark, *[{"location": make_point(10, 10 + n * 1e-5)} for n in range(points)] * 2
    )
    cluster_numbers = centres.location_clusters(docs).select("cluster_no").distinct()
    assert collect_sorted_tuples(cluster_numbers) == [
        (cluster_no,) for cluster_no in range(clusters)
    ]


def test_attack_type_classifier_beats_majority_class_baseline(store, truth):
    result = attack_type.classify_attack_type(store).toPandas()
    labelled = result.dropna(subset="actual")
    majority_class = truth.attacktype1_txt[truth.iyear < 2018].mode()[0].lower()
    baseline = (labelled.actual == majority_class).mean()
    assert (labelled.predicted == labelled.actual).mean() >= baseline + 0.2
    assert result.predicted.notna().all() and result.confidence.between(0, 1).all()


def test_attribution_beats_per_country_majority_baseline(store, truth):
    result = attribution.attribute_unknown_groups(store).toPandas().set_index("eventid")
    train = truth[is_known_label(truth.gname) & ~truth.imonth.isin([6, 12])]
    assert sorted(result.index) == sorted(truth.index.difference(train.index))
    assert (
        result.predicted.isin(train.gname).all()
        and result.confidence.between(0, 1).all()
    )
    labelled = result.dropna(subset="actual")
    top_group_by_country = train.groupby("country_txt").gname.agg(
        lambda names: names.mode()[0]
    )
    baseline = (
        truth.country_txt[labelled.index].map(top_group_by_country) == labelled.actual
    ).mean()
    assert (labelled.predicted == labelled.actual).mean() >= baseline + 0.03


def test_attribution_falls_back_to_broader_contexts(spark):
    docs = documents(
        spark,
        *[{"gname": "Big", "region_txt": "North", "country_txt": "A", "iyear": 2000}]
        * 3,
        {"gname": "Small", "region_txt": "South", "country_txt": "B", "iyear": 2000},
        {"region_txt": "North", "country_txt": "B", "iyear": 1950},
        {"region_txt": "South", "country_txt": "never seen"},
        {},
    )
    result = collect_sorted_tuples(
        attribution.attribute_unknown_groups(docs), "eventid", "predicted"
    )
    assert result == [("e004", "Small"), ("e005", "Small"), ("e006", "Big")]


def test_severity_model_meets_auc_and_calibration_thresholds(store):
    labelled = (
        casualties.predict_severe_incidents(store).toPandas().dropna(subset="actual")
    )
    is_severe = labelled.actual.astype(bool)
    mean_negatives_outranked = (
        labelled.probability.rank()[is_severe].mean() - (is_severe.sum() + 1) / 2
    )
    assert mean_negatives_outranked / (~is_severe).sum() >= 0.75
    assert abs(labelled.probability.mean() - is_severe.mean()) <= 0.05


def test_casualty_estimates_beat_mean_baseline(store, truth):
    result = casualties.estimate_missing_casualties(store).toPandas()
    assert np.isfinite(result.estimate).all() and (result.estimate > 0).all()
    actual = result.actual.dropna()

    def half_poisson_deviance(predicted):
        return (
            actual * np.log(actual.clip(lower=1) / predicted) - actual + predicted
        ).mean()

    train = truth[(truth.nkill >= 0) & (truth.nwound >= 0) & (truth.iyear < 2018)]
    assert half_poisson_deviance(
        result.estimate[actual.index]
    ) <= 0.85 * half_poisson_deviance(train.toll.mean())


def test_estimates_are_positive_when_training_casualties_are_all_zero(spark):
    docs = documents(spark, *[{"iyear": 2000, "nkill": 0, "nwound": 0}] * 9, {})
    [(estimate,)] = collect_sorted_tuples(
        casualties.estimate_missing_casualties(docs), "estimate"
    )
    assert 0 < estimate < 0.1


@pytest.mark.parametrize(
    "model",
    [casualties.predict_severe_incidents, casualties.estimate_missing_casualties],
)
def test_casualty_models_score_in_session_with_observed_metrics(spark, model):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    docs = documents(session, *[{"iyear": 2000, "nkill": 1, "nwound": 2}] * 9, {})
    [(eventid, actual, score)] = collect_sorted_tuples(model(docs.repartition(2)))
    assert (eventid, actual) == ("e009", None) and 0 < score < 3


def test_forecast_beats_seasonal_naive_baseline(store, truth):
    result = forecast.forecast_monthly_incidents(store).toPandas()
    result = result.set_index(["region_txt", "imonth"])

    def get_monthly_counts(year):
        counts = truth[truth.iyear == year].groupby(["region_txt", "imonth"]).size()
        return counts.reindex(result.index, fill_value=0)

    assert (result.actual == get_monthly_counts(2023)).all() and (
        result.forecast >= 0
    ).all()
    assert (result.forecast - result.actual).abs().sum() < (
        get_monthly_counts(2022) - result.actual
    ).abs().sum()


@pytest.mark.parametrize(
    ("model", "field", "held_out", "other_value"),
    [
        (
            attack_type.classify_attack_type,
            "attacktype1_txt",
            "iyear >= 2018",
            "Made-up Type",
        ),
        (
            attribution.attribute_unknown_groups,
            "gname",
            "imonth IN (6, 12)",
            "Made-up Group",
        ),
        (casualties.predict_severe_incidents, "nkill", "iyear >= 2018", 500),
        (casualties.estimate_missing_casualties, "nkill", "iyear >= 2018", 500),
        (forecast.forecast_monthly_incidents, "imonth", "iyear >= 2023", 1),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    store, model, field, held_out, other_value
):
    altered = store.withColumn(
        field, when(expr(held_out), other_value).otherwise(col(field))
    )
    before, after = (
        collect_sorted_tuples(model(docs).drop("actual")) for docs in (store, altered)
    )
    assert after == [pytest.approx(row) for row in before]


def make_summaries_by_year(spark, counts_by_year):
    """Build the given number of summaries per year, each year with a separate vocabulary."""
    rng = np.random.default_rng(1)
    rows = [
        {
            "iyear": year,
            "summary": "the " + " ".join(f"y{year}w{n}" for n in rng.choice(40, 6)),
        }
        for year, count in counts_by_year.items()
        for _ in range(count)
    ]
    return documents(spark, *rows, {"iyear": 1, "summary": "the"}, {"iyear": 1})


@pytest.mark.parametrize(
    "sizes, k",
    [({1990: 450, 2020: 450}, 2), ({1990: 15_000, 2000: 15_000, 2020: 30}, 4)],
)
def test_topics_separate_vocabularies_even_when_imbalanced(spark, sizes, k):
    result = topics.summary_topics(
        make_summaries_by_year(spark, sizes), ["the"], k
    ).toPandas()
    assert result.groupby("iyear").led.sum().to_dict() == {1: 1} | sizes
    assert result.groupby("iyear").share.sum().tolist() == pytest.approx(
        [1] * (len(sizes) + 1)
    )
    assert result[result.iyear == 1].topic_no.isna().all()
    for row in result[result.iyear > 1].itertuples():
        assert all(term.startswith(f"y{row.iyear}") for term in row.top_terms.split())


def test_topics_do_not_depend_on_partitioning(store):
    original, repartitioned = (
        topics.summary_topics(docs, [], k=4) for docs in (store, store.repartition(6))
    )
    assert collect_sorted_tuples(original) == collect_sorted_tuples(repartitioned)


def test_large_anomaly_list_is_not_truncated(spark):
    normal_rows = [
        {"country_txt": f"c{n}", "region_txt": "North", "gname": f"g{n}"}
        for n in range(150)
    ]
    anomalous_rows = [
        row
        | {
            "eventid": f"odd{n:03d}",
            "region_txt": "South",
            "gname": f"g{(n + 1) % 150}",
        }
        for n, row in enumerate(normal_rows)
    ]
    result = anomalies.unusual_incidents(
        documents(spark, *normal_rows * 60, *anomalous_rows)
    )
    assert collect_sorted_tuples(result, "eventid") == [
        (row["eventid"],) for row in anomalous_rows
    ]


def test_anomalous_combination_is_ranked_first_with_reason(spark):
    arson = {
        "attacktype1_txt": "Arson",
        "weaptype1_txt": "Fire",
        "nkill": 0,
        "nwound": 0,
    }
    raid = {
        "attacktype1_txt": "Raid",
        "weaptype1_txt": "Small Arms",
        "nkill": 90,
        "nwound": 0,
    }
    docs = documents(
        spark,
        *[arson] * 50,
        *[raid] * 20,
        arson | {"weaptype1_txt": " FIRE"},
        {},
        arson | {"eventid": "weapon", "weaptype1_txt": "Small Arms"},
        raid | {"eventid": "toll", "nkill": 1},
    )
    ranked = anomalies.unusual_incidents(docs, min_bits=1).collect()
    assert [(row.eventid, row.main_reason) for row in ranked] == [
        ("weapon", "weapon_for_attack"),
        ("toll", "casualties_for_attack"),
    ]
