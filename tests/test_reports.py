"""Edge cases of the report rules, tested on synthetic rows with hand-computed expected results."""

from datetime import date, timedelta

from callboard.plans import changes, history, ingest, program
from tests.support import (
    parse_utc,
    multiset,
    make_detail,
    links,
    make_listing,
    make_member,
    record,
    collect_rows,
    show,
)


def test_only_valid_listings_delist_codes(spark, make_tables):
    tables = make_tables(
        listing_responses=[
            make_listing(1, "gone", "moved", "moved"),
            make_listing(2, status=500),
            make_listing(3, body="{}"),
            make_listing(4, "moved", month=4),
            make_listing(5, month=4, body='{"data":null}'),
        ]
    )
    delisted_df = ingest.delisted_codes(spark, tables.folder)
    assert {row[4:] for row in collect_rows(delisted_df)} == {
        ("gone", 1, 3, 1, False),
        ("moved", 1, 3, 1, True),
    }


def test_listing_gaps_are_bounded_by_covered_days(spark, make_tables):
    statuses = {1: 500, 2: 200, 4: 429, 6: 200, 7: 200, 9: 500}
    polls = [
        make_listing(day, status=s, fetched=parse_utc(f"2025-03-0{day}"))
        for day, s in statuses.items()
    ]
    gaps_df = ingest.listing_gaps(
        spark, make_tables(listing_responses=polls * 2).folder
    )
    assert collect_rows(gaps_df) == multiset(
        (1, "SHOW", date(2025, 3, 3), date(2025, 3, 5), 3, 1)
    )


def test_refetch_queue_counts_failures_since_last_success(spark, make_tables):
    tables = make_tables(
        listing_responses=[
            make_listing(1, "C1", "C2"),
            make_listing(2, "C1", "C2"),
            make_listing(3, "C1", "C1"),
        ],
        detail_responses=[
            make_detail(2, 1),
            make_detail(2, 2),
            make_detail(3, 1, status=503),
        ],
    )
    queue_df = ingest.refetch_queue(spark, tables.folder)
    assert collect_rows(queue_df) == multiset(("SHOW", "C1", 2, 3, 3, 503, True))


def test_schedule_with_orphaned_links_is_new_but_skips_member_upsert(
    spark, make_tables
):
    data_dir = make_tables(
        show_members=links(1, 5), detail_records=[record(1, 1, 5)]
    ).folder
    assert collect_rows(changes.change_classification(spark, data_dir)) == multiset(
        (1, 1, 1, "new", False, False, False)
    )
    assert collect_rows(changes.stale_members(spark, data_dir)) == multiset(
        (5, "missing", None, None, "M5", "CORE")
    )


def test_reverts_can_overlap_but_must_undo_the_previous_change(spark, make_tables):
    titles = {1: ["A", None, None, "A", None], 2: ["A", "B", "C", "A"]}
    records = [
        record(10 * schedule_id + position, schedule_id, title=title)
        for schedule_id in titles
        for position, title in enumerate(titles[schedule_id])
    ]
    reverts_df = history.reverted_changes(
        spark, make_tables(detail_records=records).folder
    )
    assert collect_rows(reverts_df) == multiset(
        (11, "title", 1, 13, 2), (13, "title", 1, 14, 1)
    )


def test_roster_wipe_is_matched_to_next_non_empty_roster(spark, make_tables):
    rosters = [(), (), (2, 1), (), (3,), ()]
    records = [record(index, 1, *roster) for index, roster in enumerate(rosters)]
    tables = make_tables(show_members=links(1, 1, 2), detail_records=records)
    assert collect_rows(history.roster_wipes(spark, tables.folder)) == multiset(
        (0, 1, "1,2", 2, True), (3, 1, "1,2", 4, False), (5, 1, "3", None, None)
    )


def test_gap_equal_to_threshold_continues_active_spell(spark, make_tables):
    days = [0, 0, 30, 61]
    tables = make_tables(
        shows=[
            show(n, date=parse_utc("2025-01-01") + timedelta(days=day))
            for n, day in enumerate(days)
        ],
        members=[make_member(1)],
        show_members=[(n, 1) for n in range(len(days))] * 2,
    )
    assert collect_rows(program.member_active_spells(spark, tables.folder)) == multiset(
        (1, 1, date(2025, 1, 1), date(2025, 1, 31), 3, None),
        (1, 2, date(2025, 3, 3), date(2025, 3, 3), 1, 31),
    )


def test_teams_include_exactly_forty_percent_overlap_and_are_transitive(
    spark, make_tables
):
    rosters = [(1, 2)] * 6 + [(2, 3)] * 9 + [(4, 5)] * 4
    tables = make_tables(
        shows=[show(n) for n in range(len(rosters))],
        members=[make_member(m) for m in range(1, 7)],
        show_members=[
            link for n, roster in enumerate(rosters) for link in links(n, *roster)
        ],
    )
    assert collect_rows(program.member_teams(spark, tables.folder)) == multiset(
        (1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1), (4, 4, 1, 0), (5, 5, 1, 0)
    )


def test_ids_are_grouped_transitively_by_non_blank_codes(spark, make_tables):
    tables = make_tables(
        shows=[show(3, code="a"), show(4, code=""), show(5, code=None)],
        detail_records=[
            record(1, 2, code="a"),
            record(2, 2, code="b"),
            record(3, 1, code="b"),
            record(4, 1, code=""),
        ],
    )
    assert collect_rows(
        program.schedule_identity_groups(spark, tables.folder)
    ) == multiset((1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0), (5, 5, 1, 0))
