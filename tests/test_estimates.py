"""Validate approximate aggregates against exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callboard.models.change_risk import change_risk_scores
from callboard.models.productions import match_productions
from callboard.models.roster_completion import CastModel, suggest_held_out_members
from callboard.models.scope_flag import scope_flag_scores
from callboard.plans import history, models
from callboard.plans.catalogue import discover_queries
from callboard.plans.sql import list_sql_queries
from callboard.sources.tables import Tables
from tests.support import (
    parse_utc,
    multiset,
    links,
    make_member,
    record,
    collect_rows,
    show,
    run_sql_query,
)


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def feed(request):
    """Return a data directory and its accepted records from the reference SQL, sorted by ID."""
    data_dir = request.getfixturevalue(request.param)
    times = pq.read_table(
        f"{data_dir}/detail_records.parquet", columns=["record_id", "fetched_at"]
    )
    fetched_at_by_id = dict(zip(*times.to_pydict().values()))
    columns, rows = run_sql_query("accepted_records", data_dir)
    records = [dict(zip(columns, row)) for row in sorted(rows)]
    for rec in records:
        rec["roster"] = {int(text) for text in rec["member_ids"].split(",") if text}
        rec["date"], rec["fetched_at"] = (
            rec["show_date"],
            fetched_at_by_id[rec["record_id"]],
        )
    return data_dir, records


def area_under_curve(rows, label_col: str) -> float:
    held_out = [row for row in rows if row.fold == "test"]
    neg, pos = (
        sorted(r.score for r in held_out if r[label_col] is label)
        for label in (False, True)
    )
    u_statistic = (
        sum(bisect_left(neg, score) + bisect_right(neg, score) for score in pos) / 2
    )
    return u_statistic / len(neg) / len(pos)


@pytest.mark.parametrize(
    "name", sorted(set(discover_queries()) - set(list_sql_queries()))
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []


def test_approx_distinct_counts_are_within_tolerance(spark, feed):
    data_dir, records = feed
    records_by_period = defaultdict(list)
    for rec in records:
        for period in (f"{rec['date']:%Y-%m}", f"{rec['date']:%Y}", "ALL"):
            records_by_period[period].append(rec)

    rows = history.approx_distinct_members(spark, data_dir).collect()

    assert {row.period_key: row.record_count for row in rows} == {
        period: len(period_records)
        for period, period_records in records_by_period.items()
    }
    for row in rows:
        period_records = records_by_period[row.period_key]
        member_count = len(set().union(*(rec["roster"] for rec in period_records)))
        assert row.member_estimate == pytest.approx(member_count, rel=0.05)
        schedule_count = len({rec["schedule_id"] for rec in period_records})
        assert row.schedule_estimate == pytest.approx(schedule_count, rel=0.05)


def test_change_notice_percentiles_are_within_rank_tolerance(spark, feed):
    data_dir, records = feed
    notices, latest = defaultdict(list), {}
    for rec in records:
        previous, latest[rec["schedule_id"]] = latest.get(rec["schedule_id"], rec), rec
        for field in ("title", "date", "roster"):
            if rec[field] != previous[field]:
                notices[field].append(
                    int((rec["date"] - rec["fetched_at"]) / timedelta(minutes=1))
                )

    rows = history.approx_change_notice(spark, data_dir).collect()

    assert len(rows) == 4 * len(notices)
    for field, pct, change_count, notice in rows:
        ordered = sorted(notices[field])
        tolerance = change_count / 100 + 1
        min_rank = bisect_left(ordered, notice) + 1
        max_rank = bisect_right(ordered, notice)
        assert change_count == len(ordered) and min_rank <= max_rank
        assert min_rank - tolerance <= pct * change_count / 100 <= max_rank + tolerance


def assert_frequent_members(spark, data_dir: str, mentions: Counter) -> None:
    rows = history.approx_frequent_members(spark, data_dir).collect()
    total = mentions.total()
    assert {m for m, count in mentions.items() if count >= total / 1000} <= {
        r[0] for r in rows
    }
    for member_id, estimate, total_mentions in rows:
        assert total_mentions == total
        assert (
            mentions[member_id] >= total / 2000 >= abs(estimate - mentions[member_id])
        )


def test_frequent_members_are_found(spark, feed):
    data_dir, records = feed
    assert_frequent_members(
        spark, data_dir, Counter(m for rec in records for m in rec["roster"])
    )


def test_frequent_members_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, make_tables
):
    casts = [[-1, -2 - n % 15, *range(n * 50, n * 50 + 50)] for n in range(3_000)]
    tables = make_tables(
        detail_records=[record(n, n, *cast) for n, cast in enumerate(casts)]
    )
    assert_frequent_members(
        spark, tables.folder, Counter(m for cast in casts for m in cast)
    )


def test_scope_flag_model_meets_auc_threshold(spark, large_dir):
    assert (
        area_under_curve(models.scope_flag_model(spark, large_dir).collect(), "flag")
        >= 0.75
    )


def test_held_out_labels_do_not_affect_scope_flag_scores(spark, awkward_dir):
    records_df = Tables(spark, awkward_dir).records
    flipped_df = records_df.withColumn(
        "is_in_theater", F.expr("is_in_theater != (event_id % 5 = 0)")
    )
    scores = [
        {row.event_id: row.score for row in scope_flag_scores(df).collect()}
        for df in (records_df, flipped_df)
    ]
    assert scores[0] == pytest.approx(scores[1])
    assert all(0 <= score <= 1 for score in scores[0].values())


def test_change_risk_model_meets_auc_threshold(spark, medium_dir):
    rows = models.change_risk_model(spark, medium_dir).collect()
    assert area_under_curve(rows, "will_change") >= 0.65


def test_change_risk_labels_use_next_record_without_leaking_into_scores(spark, feed):
    data_dir, records = feed
    split = models.CHANGE_RISK_SPLIT
    next_by_schedule = {}
    expected = {}
    for rec in reversed(records):
        next_rec, next_by_schedule[rec["schedule_id"]] = (
            next_by_schedule.get(rec["schedule_id"]),
            rec,
        )
        fold = (
            "open"
            if next_rec is None
            else "train" if next_rec["fetched_at"] < split else "test"
        )
        will_change = next_rec and any(
            rec[f] != next_rec[f] for f in ("title", "date", "roster")
        )
        expected[rec["record_id"]] = fold, will_change
    post_split_ids = [r["record_id"] for r in records if r["fetched_at"] >= split]
    open_ids = [
        record_id for record_id in post_split_ids if expected[record_id][0] == "open"
    ]
    records_df = Tables(spark, data_dir).records

    rows = change_risk_scores(records_df, split).collect()
    earlier_rows = change_risk_scores(
        records_df.filter(~F.col("record_id").isin(open_ids)), split
    ).collect()

    assert {row.record_id: (row.fold, row.will_change) for row in rows} == expected
    scores = {row.record_id: row.score for row in rows}
    assert open_ids and all(
        row.score == pytest.approx(scores[row.record_id]) for row in earlier_rows
    )


def test_single_class_training_data_gives_neutral_scores(spark, make_tables):
    tables = make_tables(detail_records=[record(1, 1), record(2, 1)])
    assert collect_rows(models.change_risk_model(spark, tables.folder)) == multiset(
        (1, 1, "train", False, 0.5), (2, 1, "open", None, 0.5)
    )


def validate_and_get_hit_rates(spark, data_dir: str) -> tuple[float, float]:
    """Validate every suggestion and return the model and popularity baseline hit rates."""
    state = Tables(spark, data_dir).state
    train_df = state.shows.filter(F.col("show_date") < models.ROSTER_SPLIT)
    rosters = dict(state.rosters().collect())
    show_counts = Counter(
        m for row in train_df.collect() for m in rosters.get(row.schedule_id, [])
    )

    rows = models.roster_completion_model(spark, data_dir).collect()

    baseline_hits = 0
    for schedule_id, held_out_id, suggested, hit in rows:
        roster, suggested = rosters[schedule_id], {
            int(text) for text in suggested.split(",")
        }
        eligible = [
            m
            for m, _ in show_counts.most_common()
            if m == held_out_id or m not in roster
        ]
        assert held_out_id == roster[schedule_id % len(roster)] and hit == (
            held_out_id in suggested
        )
        assert len(suggested) == min(5, len(eligible)) and suggested <= set(eligible)
        baseline_hits += held_out_id in eligible[:5]
    return sum(row.hit for row in rows) / len(rows), baseline_hits / len(rows)


def test_roster_completion_meets_or_beats_popularity_baseline(spark, medium_dir):
    model_hit_rate, baseline_hit_rate = validate_and_get_hit_rates(spark, medium_dir)
    assert model_hit_rate >= max(0.4, baseline_hit_rate)


def test_roster_completion_meets_hit_rate_threshold_on_edge_case_data(
    spark, awkward_dir
):
    assert validate_and_get_hit_rates(spark, awkward_dir)[0] >= 0.4


@pytest.mark.parametrize("session", ["spark", "skewed_spark"])
def test_suggestions_match_brute_force_scoring(request, make_tables, session):
    rng, hot_member = Random(5), 0
    teams = [range(start, start + 12) for start in range(1, 480, 12)]
    train_casts = [[hot_member, *rng.sample(rng.choice(teams), 7)] for _ in range(160)]
    train_casts += [[hot_member, *range(1_000, 1_199)], list(range(1_150, 1_300))]
    test_casts = [[hot_member, *rng.sample(rng.choice(teams), 6)] for _ in range(20)]
    test_casts += [
        [hot_member, *rng.sample(range(1, 1_300), 60)],
        [hot_member, *range(5_000, 5_005)],
    ]
    test_casts += [list(range(start, start + 6)) for start in (1_000, 1_147, 1_250)]
    ages = [rng.randrange(1, 400) for _ in train_casts] + [0] * len(test_casts)
    tables = make_tables(
        shows=[
            show(n, date=models.ROSTER_SPLIT - timedelta(age))
            for n, age in enumerate(ages)
        ],
        show_members=[
            link
            for n, cast in enumerate(train_casts + test_casts)
            for link in links(n, *cast)
        ],
    )
    recency_weights = [(1 + age / 60) ** -2 for age in ages]
    activity = Counter()
    for cast, weight in zip(train_casts, recency_weights):
        activity.update(dict.fromkeys(cast, weight))

    state = Tables(request.getfixturevalue(session), tables.folder).state
    rows = suggest_held_out_members(state, models.ROSTER_SPLIT).collect()

    assert len(rows) == len(test_casts)
    for row in rows:
        observed, scores = (
            set(test_casts[row.schedule_id - len(train_casts)])
            - {row.hidden_member_id},
            Counter(),
        )
        for cast, weight in zip(train_casts, recency_weights):
            contribution = sum(
                weight / activity[m] for m in observed.intersection(cast)
            ) / (len(cast) - 1)
            scores.update(dict.fromkeys(set(cast) - observed, contribution))
        expected_ids = sorted(
            +scores, key=lambda partner: (-round(scores[partner], 9), partner)
        )[:5]
        assert row.suggested_ids == ",".join(map(str, expected_ids))


def test_candidates_are_pruned_before_full_scoring(make_tables, monkeypatch):
    rng, member_ids = Random(7), range(1, 61)
    casts = [
        set(rng.choices(member_ids, [m**-0.5 for m in member_ids], k=12))
        for _ in range(330)
    ]
    train_casts, test_casts = casts[:300], casts[300:]
    tables = make_tables(
        shows=[
            show(n, date=models.ROSTER_SPLIT - timedelta(n + 1))
            for n in range(len(train_casts))
        ],
        show_members=[
            link for n, cast in enumerate(train_casts) for link in links(n, *cast)
        ],
    )
    scored_counts = []
    original_scores = CastModel._scores

    def scores_spy(*args):
        scores_df = original_scores(*args)
        scored_counts.append(scores_df.count())
        return scores_df

    monkeypatch.setattr(CastModel, "_scores", scores_spy)
    model = CastModel.fit(tables.state, models.ROSTER_SPLIT)
    test_df = tables.spark.createDataFrame(
        list(enumerate(map(sorted, test_casts))),
        "schedule_id bigint, member_ids array<bigint>",
    )
    suggested = dict(model.suggest(test_df, 5).collect())

    shares = {row.member_id: row.share for row in model.shares.collect()}
    entries = model.lists.collect()
    for schedule_id, cast in enumerate(test_casts):
        exact_scores = Counter()
        for entry in (
            e for e in entries if e.list_id in cast and e.partner_id not in cast
        ):
            exact_scores[entry.partner_id] += shares[entry.list_id] * entry.weight
        assert (
            suggested[schedule_id]
            == sorted(exact_scores, key=lambda m: (-round(exact_scores[m], 9), m))[:5]
        )
    assert scored_counts[0] < 20 * len(test_casts)


def test_suggestions_fall_back_to_remaining_members(make_tables):
    state = make_tables(
        shows=[
            show(1, date=parse_utc("2024-06-01")),
            show(-4),
            show(5),
            show(6, date=None),
        ],
        show_members=links(1, 1, 2, 3)
        + links(-4, 3, 7, 8, 9, 10)
        + links(5, 1, 11, 12, 13, 14),
    ).state
    assert collect_rows(
        suggest_held_out_members(state, models.ROSTER_SPLIT)
    ) == multiset((-4, 7, "1,2", False), (5, 1, "1,2,3", True))
    test_only_state = replace(state, shows=state.shows.filter("schedule_id = 5"))
    assert collect_rows(
        suggest_held_out_members(test_only_state, models.ROSTER_SPLIT)
    ) == multiset((5, 1, "", False))


def test_title_variants_are_grouped_by_production(spark, make_tables):
    main_cast = (0, 1, 2, 3)
    alternate_cast = (0, 7, 8, 9)
    unrelated_cast = (0, 4, 5, 6)
    productions = [
        [
            *[("Otter Waltz", main_cast)] * 3,
            *[
                (title, alternate_cast)
                for title in ("OTTER☆WALTZ 🎭", "Otter Wlatz", "Oter Waltz")
            ],
            *[(title, ()) for title in ('"Otter Waltz" Encore', "Otter Waltz - Leeds")],
            ("Otter Waltz Matinée", main_cast),
            ("Heron Polka / Otter Waltz", main_cast),
        ],
        [("Otter Waltz of Leeds", unrelated_cast)],
        [
            ("Heron Polka", main_cast),
            ("Heron Polks", main_cast),
            ("Heron Polka Matinée", main_cast),
        ],
        [("Tin Rondo", main_cast), ("Tin Rondo Matinée", main_cast)],
        [("Slate Fable", main_cast), ("Slate Fable Matinée", ())],
        [("Heron Polkq", alternate_cast)],
        [
            (title, main_cast)
            for title in ("Hamlet", "Hamlet - Leeds", '"Hamlet" Encore', "Hamlet Live")
        ],
        [("Moth Tango", main_cast), ("Moth Tango - Special Night", main_cast)],
        [("Special Night", unrelated_cast)] * 4,
        [("Team A Stage", (1, 2, 3))] * 9,
        [("Team B Stage", (4, 5, 6))] * 3,
        [(None, main_cast)],
        [(" ", main_cast)],
    ]
    schedules = [
        (schedule_id, title, cast)
        for production_idx, shows in enumerate(productions)
        for schedule_id, (title, cast) in enumerate(shows, start=100 * production_idx)
    ]
    tables = make_tables(
        shows=[show(schedule_id, title) for schedule_id, title, _ in schedules],
        members=[make_member(m) for m in range(10)],
        show_members=[link for s, _, cast in schedules for link in links(s, *cast)],
    )

    matches_df = match_productions(tables.state).select("schedule_id", "production_id")
    recap_df = models.production_recap(spark, tables.folder).filter("production_id = 0")

    assert collect_rows(matches_df) == multiset(
        *((s, s - s % 100) for s, _, _ in schedules)
    )
    metrics_df = recap_df.select("production_title", "performances", "performers")
    assert collect_rows(metrics_df) == multiset(("Otter Waltz", 10, 7))


def test_titles_with_one_typo_match_regardless_of_position_or_length(make_tables):
    rng = Random(3)

    def generate_title(word_count: int) -> str:
        return " ".join(
            "".join(rng.choices("abcdefghij", k=6)) for _ in range(word_count)
        )

    def add_typo(title: str) -> str:
        pos = rng.randrange(len(title) - 1)
        prefix, (first, second), suffix = (
            title[:pos],
            title[pos : pos + 2],
            title[pos + 2 :],
        )
        typo = rng.choice([first, first + "z", second + first, "z" + first + second])
        return prefix + typo + suffix

    original_titles = [
        generate_title(word_count)
        for word_count in (1, 2, 3, 5, 9, 60)
        for _ in range(4)
    ]
    shows = [
        show(100 * production_idx + n, title if n < 9 else add_typo(title))
        for production_idx, title in enumerate(original_titles)
        for n in range(20)
    ]

    matches_df = match_productions(make_tables(shows=shows).state).select(
        "schedule_id", "production_id"
    )

    assert collect_rows(matches_df) == multiset(
        *((row[0], row[0] - row[0] % 100) for row in shows)
    )
