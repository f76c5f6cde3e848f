"""Predict which events are in the theater. The upstream flag can be missing or a false positive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.schedules import is_event
from callboard.functions.titles import title_words
from callboard.models.classifier import (
    TEST,
    TRAIN,
    NEUTRAL_SCORE,
    signed_log_bucket,
    categorical_feature,
    with_scores,
)


def scope_flag_scores(records: DataFrame, num_folds: int = 5) -> DataFrame:
    """Score each event using the title words and cast of its latest record.

    One in ``num_folds`` labeled events is held out for evaluation. An event is ``suspect`` if it
    is flagged as in the theater but the model predicts otherwise.
    """
    latest_record = F.max_by(F.struct("is_in_theater", "title", "members"), "record_id")
    events = (
        records.filter(is_event("schedule_type") & F.isnotnull("event_id"))
        .groupBy("event_id")
        .agg(latest_record.alias("last"))
        .select("event_id", "last.*")
    )
    fold = (
        F.when(F.isnull("is_in_theater"), "unlabeled")
        .when(F.pmod("event_id", F.lit(num_folds)) == 0, TEST)
        .otherwise(TRAIN)
    )
    member_types = F.coalesce("members.member_type", F.array())
    features = F.concat(
        F.split(title_words(F.coalesce("title", F.lit(""))), " "),
        F.transform(
            F.array_distinct(member_types),
            lambda member_type: categorical_feature("has", member_type),
        ),
        F.array(
            categorical_feature("cast", F.size(member_types)),
            categorical_feature("cast_about", signed_log_bucket(F.size(member_types))),
        ),
    )
    examples = events.select(
        "event_id",
        F.col("is_in_theater").alias("flag"),
        fold.alias("fold"),
        features.alias("traits"),
    )
    scored = with_scores(examples, "flag", buckets=1 << 14, regularization=0.005)
    return scored.withColumn(
        "suspect", F.expr(f"flag IS TRUE AND score < {NEUTRAL_SCORE}")
    )
