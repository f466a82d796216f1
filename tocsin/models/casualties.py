"""Predict incident severity and casualties from features that exclude the casualty counts.

Both models are logistic regressions on categorical features, so incidents with identical features
are aggregated into one weighted example. The store is scanned once, and the solver iterates over
a table whose size is bounded by the number of feature combinations.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    lit,
    posexplode,
    when,
)

from tocsin.frames import create_single_row_df
from tocsin.functions.casualties import MEDIUM_MAX_CASUALTIES, casualties
from tocsin.functions.labels import normalize_label
from tocsin.models.training import HOLDOUT_START_YEAR, split_by_year
from tocsin.schemas import FLAG_FIELDS
from tocsin.scratch import materialize, create_scratch_folder

FEATURE_FIELDS = (
    "region_txt",
    "attacktype1_txt",
    "targtype1_txt",
    "weaptype1_txt",
    *FLAG_FIELDS,
)

_NUM_HASH_FEATURES = 1 << 13
# L2 regularization strength. The prior is fixed, so its effect shrinks as the training set grows.
_PRIOR_PRECISION = 3.0
_MAX_ITERATIONS = 20


def _known_casualties() -> Column:
    return when((col("nkill") >= 0) & (col("nwound") >= 0), casualties())


def _with_features(df: DataFrame) -> DataFrame:
    """Hash the features as tokens such as ``suicide=true``. Unseen tokens have no effect."""
    feature_tokens = [
        concat_ws("=", lit(field), normalize_label(col(field).cast("string")))
        for field in FEATURE_FIELDS
    ]
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return encoder.transform(df.withColumn("traits", array(*feature_tokens)))


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which is not serializable once it has observed any metrics.
    """
    path = f"{create_scratch_folder(spark, 'model')}/model"
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)


def _with_odds(
    train_df: DataFrame, scoring_df: DataFrame, positives: Column, negatives: Column
) -> DataFrame:
    """Fit the ``odds`` between two aggregates on ``train_df`` and add them to ``scoring_df``."""
    aggregated = train_df.groupBy(*FEATURE_FIELDS).agg(
        positives.alias("ayes"), negatives.alias("noes")
    )
    # A pseudocount of 0.5 per class keeps the odds finite when one class never occurs.
    pseudocounts = create_single_row_df(train_df.sparkSession, ayes=0.5, noes=0.5)
    weighted = materialize(
        aggregated.unionByName(pseudocounts, allowMissingColumns=True)
        .select(
            *FEATURE_FIELDS, posexplode(array("noes", "ayes")).alias("label", "weight")
        )
        .filter(col("weight") > 0),
        "examples",
    )
    total_weight = weighted.agg(F.sum("weight")).first()[0]
    fitted = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / total_weight,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(_with_features(weighted))
    model = _strip_training_summary(train_df.sparkSession, fitted)
    log_odds = vector_to_array("rawPrediction")[1]
    return model.transform(_with_features(scoring_df)).withColumn("odds", exp(log_odds))


def predict_severe_incidents(
    documents: DataFrame, held_out_from: int = HOLDOUT_START_YEAR
) -> DataFrame:
    """Predict the probability of High or Critical severity for holdout and unlabelled incidents."""
    labelled = documents.withColumn(
        "actual", _known_casualties() > MEDIUM_MAX_CASUALTIES
    )
    train_df, scoring_df = split_by_year(labelled, held_out_from)
    scored = _with_odds(
        train_df, scoring_df, count_if("actual"), count_if(~col("actual"))
    )
    odds = col("odds")
    return scored.select("eventid", "actual", (odds / (1 + odds)).alias("probability"))


def estimate_missing_casualties(
    documents: DataFrame, held_out_from: int = HOLDOUT_START_YEAR
) -> DataFrame:
    """Estimate expected casualties for holdout incidents and those without valid counts.

    The odds of casualties to incidents equal the mean per incident. Fitting them amounts to
    geometric regression, which unlike Poisson regression stays stable on long-tailed counts.
    """
    labelled = documents.withColumn("actual", _known_casualties())
    train_df, scoring_df = split_by_year(labelled, held_out_from)
    scored = _with_odds(train_df, scoring_df, F.sum("actual"), count("*"))
    return scored.select("eventid", "actual", col("odds").alias("estimate"))
