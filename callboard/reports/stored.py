"""Views and integrity checks for the stored tables, which have no database constraints."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.rosters import ids_or_empty
from callboard.functions.schedules import EVENT, SHOW
from callboard.functions.titles import title_key
from callboard.operators.components import connected_components
from callboard.operators.records import filter_accepted_records
from callboard.operators.skew import with_group_totals
from callboard.state import State
from callboard.workspace import materialize


def shows_with_rosters(state: State) -> DataFrame:
    """Return each show with its ``member_ids``, or an empty array if it has no links."""
    joined = state.shows.join(state.rosters(), "schedule_id", "left")
    return joined.withColumn("member_ids", ids_or_empty("member_ids"))


def shows_with_members(state: State) -> DataFrame:
    """Return a row per show and roster member; an empty roster gets one with null member columns."""
    member_links = state.seats().join(state.members, "member_id", "left")
    return state.shows.join(member_links, "schedule_id", "left")


def shows_with_link_counts(state: State) -> DataFrame:
    """Return each show with its roster, link row count and number of stored members."""
    known_members = state.known_ids().withColumn("is_known", F.lit(True))
    links = state.links.filter(F.isnotnull("schedule_id")).join(
        known_members, "member_id", "left"
    )
    known_ids = F.collect_set(F.when(F.col("is_known"), F.col("member_id")))
    per_show = state.per_schedule(links).agg(
        F.sort_array(F.collect_set("member_id")).alias("member_ids"),
        F.count("*").alias("link_rows"),
        F.size(known_ids).cast("long").alias("known_members"),
    )
    return (
        state.shows.join(per_show, "schedule_id", "left")
        .withColumn("member_ids", ids_or_empty("member_ids"))
        .fillna(0, ["link_rows", "known_members"])
    )


def integrity_audit(state: State) -> DataFrame:
    """Return the number of checked and failed rows for each integrity check.

    Each table is aggregated once. Shows without a cast and unused members are counted by
    subtracting the distinct ids with a valid link from the show and member totals.
    """
    row_count = F.col("count")

    def sum_counts_if(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), row_count))

    def count_linked(key: str) -> Column:
        return F.count_distinct(
            F.when(F.col("has_show") & F.col("has_member"), F.col(key))
        )

    link_counts = (
        state.links.groupBy("schedule_id", "member_id")
        .count()
        .join(
            state.shows.selectExpr("schedule_id", "true AS has_show"),
            "schedule_id",
            "left",
        )
        .join(
            state.members.selectExpr("member_id", "true AS has_member"),
            "member_id",
            "left",
        )
    )
    code_counts = state.shows.groupBy("reference_code").agg(
        F.count("*").alias("count"),
        F.count_if(F.isnull("show_date")).alias("undated"),
        F.count_if(~F.col("event_type").isin(SHOW, EVENT)).alias("odd"),
    )
    total = F.sum(row_count)
    zero = F.lit(0).cast("long")
    check_results = [
        _count_check_failures(
            link_counts,
            link_null=(
                total,
                sum_counts_if("schedule_id IS NULL OR member_id IS NULL"),
            ),
            link_repeated=(total, F.sum(row_count - 1)),
            link_without_show=(
                total,
                sum_counts_if("schedule_id IS NOT NULL AND has_show IS NULL"),
            ),
            link_without_member=(
                total,
                sum_counts_if("member_id IS NOT NULL AND has_member IS NULL"),
            ),
            show_without_cast=(zero, -count_linked("schedule_id")),
            member_unused=(zero, -count_linked("member_id")),
        ),
        _count_check_failures(
            code_counts,
            show_without_date=(total, F.sum("undated")),
            show_odd_type=(total, F.sum("odd")),
            show_shared_code=(
                total,
                sum_counts_if("reference_code IS NOT NULL AND count > 1"),
            ),
            show_without_cast=(total, total),
        ),
        _count_check_failures(
            state.members, member_unused=(F.count("*"), F.count("*"))
        ),
    ]
    sums = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("checked_rows", "bad_rows")
    )
    return reduce(DataFrame.unionByName, check_results).groupBy("check_name").agg(*sums)


def twin_schedules(state: State) -> DataFrame:
    """Find duplicate shows by title, date and roster, using the lowest id as the group id."""
    duplicate_keys = ["title", "show_date", "member_ids"]
    shows = shows_with_rosters(state).select("schedule_id", *duplicate_keys).dropna()
    return (
        with_group_totals(
            shows,
            duplicate_keys,
            group_id=F.min("schedule_id"),
            group_size=F.count("*"),
        )
        .filter("group_size > 1")
        .select(
            "schedule_id",
            "group_id",
            "group_size",
            F.size("member_ids").alias("roster_size"),
        )
    )


def title_variants(shows: DataFrame) -> DataFrame:
    """Find titles that differ only in case or whitespace, along with their most frequent variant."""
    titles = (
        shows.groupBy("title")
        .agg(F.count("*").alias("show_count"))
        .withColumn("title_key", title_key("title"))
        .filter(F.col("title_key") != "")
    )
    return (
        with_group_totals(
            titles,
            ["title_key"],
            preferred_title=F.min_by("title", F.struct(-F.col("show_count"), "title")),
            key_show_count=F.sum("show_count"),
        )
        .filter("key_show_count > show_count")
        .select("title", "title_key", "preferred_title", "show_count", "key_show_count")
    )


def identity_groups(records: DataFrame, shows: DataFrame) -> DataFrame:
    """Group all schedule ids into connected components linked by shared reference codes.

    Ids that share a code each get an edge to the lowest of them, avoiding pairwise edges.
    """
    stored = shows.select("schedule_id", F.col("reference_code").alias("code"))
    fetched = filter_accepted_records(records).select("schedule_id", "code")
    id_code_pairs = materialize(stored.unionByName(fetched).distinct())
    has_code = F.coalesce(F.col("code") != "", F.lit(False))
    edges = with_group_totals(
        id_code_pairs.filter(has_code), ["code"], anchor=F.min("schedule_id")
    )
    groups = connected_components(edges.drop("code")).toDF("schedule_id", "group_id")
    ids = (
        edges.unionByName(id_code_pairs.filter(~has_code), allowMissingColumns=True)
        .groupBy("schedule_id")
        .agg(F.count_if(F.col("anchor") == F.col("schedule_id")).alias("own_codes"))
        .join(groups, "schedule_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "schedule_id"))
    )
    return with_group_totals(
        ids,
        ["group_id"],
        census=groups,
        group_size=F.count("*"),
        code_count=F.sum("own_codes"),
    ).select("schedule_id", "group_id", "group_size", "code_count")


def _count_check_failures(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Return one row of checked and failed counts per check, using a single aggregation."""
    aggregations = [
        F.struct(checked.alias("checked_rows"), failed.alias("bad_rows")).alias(name)
        for name, (checked, failed) in checks.items()
    ]
    per_check = df.agg(*aggregations).unpivot([], list(checks), "check_name", "rows")
    return per_check.select("check_name", "rows.*")
