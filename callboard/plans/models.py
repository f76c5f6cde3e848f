"""Model queries, each including held-out rows for evaluation."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from callboard.models.change_risk import change_risk_scores
from callboard.models.productions import match_productions
from callboard.models.roster_completion import suggest_held_out_members
from callboard.models.scope_flag import scope_flag_scores
from callboard.reports.recaps import run_recap
from callboard.sources.tables import Tables
from callboard.workspace import materialize

CHANGE_RISK_SPLIT = datetime(2025, 4, 15, tzinfo=UTC)
ROSTER_SPLIT = datetime(2025, 1, 1, tzinfo=UTC)


def scope_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each event is in the theater, regardless of its flag."""
    return scope_flag_scores(Tables(spark, data_dir).records)


def change_risk_model(
    spark: SparkSession, data_dir: str, split: datetime = CHANGE_RISK_SPLIT
) -> DataFrame:
    """Predict the probability that each polled schedule changes by its next poll."""
    return change_risk_scores(Tables(spark, data_dir).records, split)


def roster_completion_model(
    spark: SparkSession, data_dir: str, split: datetime = ROSTER_SPLIT
) -> DataFrame:
    """Suggest five candidates for each cast's held-out member from ``split`` on, and flag hits."""
    return suggest_held_out_members(Tables(spark, data_dir).state, split)


def production_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match shows to productions, allowing for typos, town suffixes and title decorations."""
    return match_productions(Tables(spark, data_dir).state)


def production_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each production's performances across all of its title variants."""
    state = Tables(spark, data_dir).state
    productions_df = materialize(match_productions(state).drop("title"))
    enriched_state = replace(
        state, shows=state.shows.join(productions_df, "schedule_id")
    )
    return (
        productions_df.filter("schedule_id = production_id")
        .select("production_id", "production_title")
        .join(run_recap(enriched_state, "production_id"), "production_id")
    )
