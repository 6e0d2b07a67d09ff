"""Predict the three-year closure risk of recently opened sites from historical outcomes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, exp, least, lit, when

from sitebook.models.traits import build_site_features
from sitebook.storage import materialize

EARLY_CLOSURE_DAYS = 1095

# To avoid target leakage, features must exclude the state, period start and update timestamp.
_CATEGORICAL_FEATURES = ["division", "staff_band", "legal_form", "department", "is_qpv"]
_FEATURE_COLUMNS = [*_CATEGORICAL_FEATURES, "recency"]

# Prior variance of each coefficient (L2 regularization). It shrinks rare categories toward the
# mean, and its effect decreases as the training set grows.
_PRIOR_VARIANCE = 0.1


def predict_closure_risk(
    establishments: DataFrame,
    legal_units: DataFrame,
    geolocation: DataFrame,
    first_test_year: int,
    first_scored_year: int,
) -> DataFrame:
    """Predict each site's ``risk`` of early closure using logistic regression.

    Sites are split by creation year to mirror production use: the model trains only on those
    created before ``first_test_year``, and the following years are held out for evaluation.
    Sites created in or after ``first_scored_year`` are too recent to have a known outcome.
    """
    year = F.year("created")
    split = (
        when(year < first_test_year, "train")
        .when(year < first_scored_year, "test")
        .otherwise("score")
    )
    closed_early = (datediff("closed", "created") <= EARLY_CLOSURE_DAYS).eqNullSafe(
        True
    )
    # Near 1 for the latest training years and flat for old ones, including placeholder dates.
    recency = exp(least(year - first_test_year, lit(0)) / 15)
    examples = materialize(
        build_site_features(establishments, legal_units, geolocation).select(
            "siret",
            split.alias("split_name"),
            when(year < first_scored_year, closed_early).alias("closed_early"),
            *_CATEGORICAL_FEATURES,
            recency.alias("recency"),
        )
    )
    return _with_risk(examples).select("siret", "split_name", "closed_early", "risk")


def _with_risk(examples: DataFrame) -> DataFrame:
    training = examples.filter(col("split_name") == "train")
    train_count, closure_count = training.agg(
        count("*"), count_if("closed_early")
    ).first()
    if closure_count in (0, train_count):
        return examples.withColumn("risk", lit((closure_count + 1) / (train_count + 2)))

    # Aggregate identical examples into one weighted row to speed up each optimizer iteration.
    label = col("closed_early").cast("double").alias("label")
    weighted_examples = materialize(training.groupBy(*_FEATURE_COLUMNS, label).count())
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=2**14
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / (_PRIOR_VARIANCE * train_count),
        standardization=False,
        tol=1e-5,
    )
    scored = estimator.fit(hasher.transform(weighted_examples)).transform(
        hasher.transform(examples)
    )
    return scored.withColumn("risk", vector_to_array(col("probability"))[1])
