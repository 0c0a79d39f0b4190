"""Default-risk scores from customer features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64  #: places for the categories of a column, whatever values turn up


def one_hot(place: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda at: (at == place).cast("double"))


def feature_values(rows: DataFrame, features: list[str]) -> Column:
    """Numbers on a signed logarithmic scale, which of them are missing, and hashed categories."""
    numbers, categories = [], []
    for name in features:
        value = F.col(name)
        if isinstance(rows.schema[name].dataType, T.StringType):
            categories.append(one_hot(F.pmod(F.xxhash64(F.coalesce(F.lower(F.trim(value)), F.lit(""))), F.lit(BUCKETS))))
        else:
            size = F.signum(value) * F.log1p(F.abs(value))
            numbers += [F.coalesce(size, F.lit(0.0)), value.isNull().cast("double")]
    return F.concat(F.array(*numbers), *categories)


def risk_scores(known: DataFrame, rows: DataFrame, features: list[str], strength: float = 0.1) -> DataFrame:
    """``rows`` with ``score``, the probability that ``label`` is 1 as learned from ``known``.

    Only ``features`` count; labels of ``rows`` are never read. Missing values and
    unseen categories are scored too. If ``known`` is empty, every score is 0.5.
    ``strength`` is that of the regularisation: less fits ``known`` more closely.
    """
    if known.isEmpty():
        return rows.withColumn("score", F.lit(0.5))
    learner = LogisticRegression(regParam=strength, maxIter=50)
    vector = array_to_vector(feature_values(known, features)).alias("features")
    model = learner.fit(known.select("label", vector))
    # The model is a short list of weights, so scoring is a plain expression.
    weights = F.array(*map(F.lit, model.coefficients.toArray().tolist()))
    weighted = F.zip_with(feature_values(rows, features), weights, lambda value, weight: value * weight)
    total = F.aggregate(weighted, F.lit(float(model.intercept)), lambda total, part: total + part)
    return rows.withColumn("score", 1 / (1 + F.exp(-total)))
