"""Classify the attack type from the incident summary."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, get, lit, trim, when

from tocsin.frames import create_empty_df
from tocsin.functions.labels import normalize_label, is_known_label
from tocsin.functions.text import tokens
from tocsin.models.training import HOLDOUT_START_YEAR, PREDICTION_SCHEMA, split_by_year

_NUM_HASH_FEATURES = 1 << 12
_SMOOTHING = 1.0


def _with_words(documents: DataFrame) -> DataFrame:
    return documents.withColumn("words", tokens("summary"))


def fit_attack_type(train_df: DataFrame) -> PipelineModel:
    """Fit naive Bayes, which needs one pass over the text, to predict ``actual`` from ``summary``."""
    stages = [
        StringIndexer(inputCol="actual", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(_with_words(train_df))


def predict_attack_type(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``confidence`` columns based only on ``summary``.

    Naive Bayes is overconfident: use the confidence for ranking, not as a calibrated probability.
    """
    indexer, *scoring_stages = model.stages
    scored = PipelineModel(scoring_stages).transform(_with_words(documents))
    return scored.select(
        *documents.columns,
        get(lit(list(indexer.labels)), col("prediction").cast("int")).alias(
            "predicted"
        ),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def classify_attack_type(
    documents: DataFrame, held_out_from: int = HOLDOUT_START_YEAR
) -> DataFrame:
    """Train on labelled summaries before ``held_out_from`` and classify all other summaries.

    ``actual`` is the recorded type in lowercase, or null if unknown. Returns an empty DataFrame
    if there is no training data.
    """
    with_summary = documents.filter(trim("summary") != "").withColumn(
        "actual",
        when(is_known_label("attacktype1_txt"), normalize_label("attacktype1_txt")),
    )
    train_df, scoring_df = split_by_year(with_summary, held_out_from)
    if train_df.isEmpty():
        return create_empty_df(documents.sparkSession, PREDICTION_SCHEMA)
    return predict_attack_type(fit_attack_type(train_df), scoring_df).select(
        *PREDICTION_SCHEMA.names
    )
