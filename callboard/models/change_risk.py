"""Predict which schedules will change by their next poll, so that they can be fetched first."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.dates import day_of
from callboard.models.classifier import (
    TEST,
    TRAIN,
    signed_log_bucket,
    categorical_feature,
    with_scores,
)
from callboard.operators.changes import COMPARED_FIELDS, changed_fields
from callboard.operators.records import build_schedule_timelines


def change_risk_scores(records: DataFrame, train_before: datetime) -> DataFrame:
    """Score each accepted record with the probability that its schedule's next record differs.

    The model is trained on outcomes known before ``train_before`` and tested on later ones.
    Features use only the current and earlier records; only the label uses future data.
    """
    compared_columns = list(COMPARED_FIELDS.values())
    current_values = F.struct(*compared_columns)
    just_changed = (F.col("previous") != current_values).eqNullSafe(True)
    polls = (
        build_schedule_timelines(
            records, "fetched_at", "schedule_type", *compared_columns
        )
        .with_previous(*compared_columns)
        .with_next("fetched_at", *compared_columns)
        .with_running_sums(polls=F.lit(1), changes=just_changed.cast("long"))
        .rows()
    )
    next_record = F.col("next")
    will_change = F.when(
        next_record.isNotNull(), next_record.dropFields("fetched_at") != current_values
    )
    fold = (
        F.when(next_record.isNull(), "open")
        .when(next_record.fetched_at < F.lit(train_before), TRAIN)
        .otherwise(TEST)
    )
    lead_time_bucket = signed_log_bucket(
        F.datediff(day_of("show_date"), day_of("fetched_at"))
    )
    features = F.array(
        categorical_feature("days_to_go", lead_time_bucket, F.size("member_ids") > 0),
        categorical_feature("type", "schedule_type"),
        categorical_feature(
            "just_changed", F.when(just_changed, F.array_join(changed_fields(), ","))
        ),
        categorical_feature(
            "change_rate",
            signed_log_bucket(F.floor(F.col("changes") * 10 / F.col("polls"))),
        ),
        categorical_feature("polls", signed_log_bucket("polls")),
    )
    examples = polls.select(
        "record_id",
        "schedule_id",
        fold.alias("fold"),
        will_change.alias("will_change"),
        features.alias("traits"),
    )
    return with_scores(examples, "will_change", buckets=1 << 12, regularization=0.0001)
