"""Data quality checks, summaries and co-star network analysis for the stored program."""

from pyspark.sql import DataFrame, SparkSession

from callboard.operators.costars import build_costar_network
from callboard.reports import network, recaps, stored
from callboard.reports.similar_rosters import similar_roster_pairs
from callboard.sources.tables import Tables


def state_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nine checks on the stored tables for broken references, duplicates and gaps."""
    return stored.integrity_audit(Tables(spark, data_dir).state)


def twin_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate shows stored under different ids for review, without merging them."""
    return stored.twin_schedules(Tables(spark, data_dir).state)


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that differ only in case or whitespace, with a canonical spelling."""
    return stored.title_variants(Tables(spark, data_dir).shows)


def schedule_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same schedule reissued upstream."""
    tables = Tables(spark, data_dir)
    return stored.identity_groups(tables.records, tables.shows)


def member_year_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each member's appearances by year."""
    return recaps.member_year_recap(Tables(spark, data_dir).state)


def top_members_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten members with the most appearances in each month."""
    return recaps.top_members_by_month(Tables(spark, data_dir).state)


def member_active_spells(
    spark: SparkSession, data_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """Return each member's active periods, showing debuts, long breaks and comebacks."""
    return recaps.member_active_spells(Tables(spark, data_dir).state, max_gap_days)


def member_rolling_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's rolling 1-day, 7-day, 28-day and career-to-date workload."""
    return recaps.member_rolling_load(Tables(spark, data_dir).state)


def title_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run of each exact title."""
    return recaps.run_recap(Tables(spark, data_dir).state, "title")


def schedule_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the published program by month, year and type, with subtotals."""
    return recaps.schedule_rollup(Tables(spark, data_dir).state)


def member_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's five most frequent co-stars."""
    state = Tables(spark, data_dir).state
    return network.top_partners(build_costar_network(state), state.members)


def member_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer teams from the co-star network, since upstream does not publish them."""
    return network.teams(build_costar_network(Tables(spark, data_dir).state))


def member_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's centrality in the co-star network."""
    return network.centrality(build_costar_network(Tables(spark, data_dir).state))


def similar_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of shows with nearly identical casts."""
    return similar_roster_pairs(Tables(spark, data_dir).state)
