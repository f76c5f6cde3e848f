"""Logistic regression on hashed categorical features, shared by the binary classifiers."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.workspace import materialize

TRAIN, TEST = "train", "test"
NEUTRAL_SCORE = 0.5


def categorical_feature(name: str, *values: Column | str) -> Column:
    """Build a categorical feature token such as ``days=3``."""
    return F.concat_ws("=", F.lit(name), *values)


def signed_log_bucket(value: Column | str) -> Column:
    """Bucket a value on a signed log2 scale: 0, 1, 2 to 3, 4 to 7, and so on."""
    return (F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))).cast("int")


def with_scores(
    examples: DataFrame, label_col: str, *, buckets: int, regularization: float
) -> DataFrame:
    """Fit on the train fold and replace ``traits`` with ``score``, the positive-class probability.

    Features are hashed into ``buckets``, so the model size is independent of the data. Duplicate
    examples are aggregated into one weighted row. If the train fold lacks either class of
    ``label_col``, every score is 0.5.
    """
    examples = materialize(examples)
    train_df = examples.filter(F.col("fold") == TRAIN)
    if len(train_df.agg(F.collect_set(label_col)).first()[0]) < 2:
        return examples.drop("traits").withColumn("score", F.lit(NEUTRAL_SCORE))

    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=buckets, binary=True
    )
    weighted_df = train_df.groupBy(
        "traits", F.col(label_col).cast("double").alias("label")
    ).count()
    estimator = LogisticRegression(
        weightCol="count",
        regParam=regularization,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    model = estimator.fit(hashing_tf.transform(weighted_df))
    return model.transform(hashing_tf.transform(examples)).select(
        *examples.drop("traits").columns,
        vector_to_array(F.col("probability"))[1].alias("score")
    )
