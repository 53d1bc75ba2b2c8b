"""A classifier that predicts whether a call is a known variant from its annotations alone."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from strandloom.functions import derive_columns
from strandloom.functions.text import parse_finite_double
from strandloom.sources.vcf import info_value

# INFO keys: depth, strand bias, mapping quality and quality by depth.
INFO_ANNOTATIONS = ("DP", "FS", "MQ", "QD")

_FEATURE_NAMES = ("qual", *INFO_ANNOTATIONS)


def with_measurements(calls: DataFrame) -> DataFrame:
    """Replace ``qual`` and ``info`` with ``measurements``: log-scaled features and missing-value indicators."""
    extracted = derive_columns(
        calls, **{key: info_value(key) for key in INFO_ANNOTATIONS}
    )
    parsed = derive_columns(
        extracted,
        **{key: parse_finite_double(key, signed=True) for key in INFO_ANNOTATIONS},
    )
    scaled = (
        f"coalesce(signum({name}) * log1p(abs({name})), 0D)" for name in _FEATURE_NAMES
    )
    missing = (f"double({name} IS NULL)" for name in _FEATURE_NAMES)
    return derive_columns(
        parsed, measurements=f"array({', '.join([*scaled, *missing])})"
    ).drop("info", *_FEATURE_NAMES)


def fit_confidence(calls: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``is_known`` from ``measurements``."""
    # Add one all-missing example per label so that the fit is defined for any input, even an empty one.
    missing_features = f"concat(array_repeat(0D, {len(_FEATURE_NAMES)}), array_repeat(1D, {len(_FEATURE_NAMES)}))"
    prior = calls.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", missing_features
    )
    training_data = calls.selectExpr("double(is_known) AS label", "measurements").union(
        prior
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=30, tol=1e-4
    )
    return estimator.fit(
        training_data.withColumn("features", array_to_vector("measurements"))
    )


def score_confidence(calls: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``measurements`` with ``confidence``, the predicted probability that the call is a known variant."""
    scored = model.transform(
        calls.withColumn("features", array_to_vector("measurements"))
    )
    return scored.select(
        *calls.drop("measurements").columns,
        vector_to_array("probability")[1].alias("confidence"),
    )
