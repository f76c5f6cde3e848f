"""Test queries against hand-computed results. All input is synthetic, and some is malformed."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from callboard.plans.catalogue import discover_queries
from tests.support import (
    SHOW_DATE,
    parse_utc,
    multiset,
    make_detail,
    links,
    make_member,
    collect_rows,
    show,
    write_tables,
)

FEBRUARY = parse_utc("2025-02-20")
MARCH = parse_utc("2025-03-01")
APRIL = parse_utc("2025-04-01")
LATE_MARCH = parse_utc("2025-03-20")
EARLY_APRIL = parse_utc("2025-04-02")
MAY_EVE = parse_utc("2025-04-30T17:00")
MAY_EVE_TEXT = "2025-05-01T00:00:00+07:00"
SHOW_EPOCH = 1741194000

ADA = (1, "Ada", "TRAINEE")
ADA_PROMOTED = (1, "Ada", "CORE")
BO = (2, "Bo", None)


def make_fetched_record(
    record_id, run_id, fetched_at, kind, schedule_id, title, date, cast
) -> tuple:
    ids = (schedule_id, None) if kind == "EVENT" else (None, schedule_id)
    return record_id, run_id, fetched_at, kind, *ids, "C", title, date, True, cast


def make_monthly_file(path: str, *schedules: list) -> tuple:
    return path, MARCH, json.dumps({"schedules": schedules})


def published(schedule_id, title="Gala", epoch=SHOW_EPOCH, cast=()) -> list:
    return [schedule_id, f"C{schedule_id}", title, epoch, "S", cast]


TABLES = {
    "shows": [show(1), show(2), show(3)],
    "members": [make_member(1), make_member(2), make_member(3)],
    "show_members": links(1, 1, 3, 3, None) + links(2, 1, 2, 404),
    "detail_records": [
        *[
            make_fetched_record(
                1, 1, FEBRUARY, "SHOW", 1, None, "2025-04-01", [ADA_PROMOTED, BO, ADA]
            )
        ]
        * 2,
        make_fetched_record(2, 1, MARCH, "EVENT", 7, "Fair", MAY_EVE_TEXT, None),
        make_fetched_record(
            3, 2, LATE_MARCH, "SHOW", 1, None, "2025-04-01", [BO, ADA_PROMOTED]
        ),
        make_fetched_record(4, 3, EARLY_APRIL, "SHOW", 1, None, "2025-04-01", [BO]),
        make_fetched_record(5, 3, EARLY_APRIL, "SHOW", 8, "Late", "2025-05-01", []),
        make_fetched_record(6, 3, EARLY_APRIL, "SHOW", 9, "Bad", "soon", [ADA]),
    ],
    "detail_responses": [
        *[make_detail(1, 1, 5, 4, fetched=parse_utc("2025-03-02T05:59:59"))] * 2,
        make_detail(1, 2, status=429, fetched=parse_utc("2025-03-02T06:00")),
    ],
    "schedule_files": [
        make_monthly_file(
            "a/2025-03.json",
            published(1, "Old", cast=[1]),
            published(2, cast=[2, 1, 1]),
        ),
        make_monthly_file("b/2025-03.json", published(6), [6], published(6, epoch=0)),
        make_monthly_file("a/index.json"),
        ("a/2025-04.json", MARCH, '{"schedules":[[1,'),
    ],
    "member_files": [
        ("a/members.json", MARCH, '{"1":7,"1":"Ada","2":"Bo","2":7,"3":null,"04":"X"}'),
        ("b/members.json", MARCH, '{"1":"Ad'),
        ("c/members.json", MARCH, '["Ada"]'),
    ],
}


def expected_hub_score() -> float:
    """Return the expected PageRank of member 1.

    Members 2 and 3 each share one show with member 1 and contribute their entire score to it.
    """
    score = 1 / 3
    for _ in range(20):
        score = 0.05 + 0.85 * (1 - score)
    return score


def round_significant(value: float) -> float:
    return float(f"{value:.9g}")


EXPECTED = {
    "field_changes": [
        (1, "title", 1, 1, "Gala", None),
        (1, "date", 1, 2, "2025-03-05T17:00:00+00:00", "2025-04-01T00:00:00+00:00"),
        (1, "members_added", 1, 3, None, "2"),
        (1, "members_removed", 1, 4, "3", None),
        (4, "members_removed", 1, 1, "1", None),
    ],
    "roster_diff": [(1, 4, "2", "1,3", 0)],
    "roster_entries": [
        (1, 1, 1, *ADA_PROMOTED, False),
        (1, 2, 1, *BO, True),
        (1, 3, 1, *ADA, True),
        (3, 1, 1, *BO, True),
        (3, 2, 1, *ADA_PROMOTED, True),
        (4, 1, 1, *BO, True),
    ],
    "new_counts_by_month": [("2025-05", 2, 1, 2, 1)],
    "schedule_history": [
        (1, 1, None, APRIL, "SHOW", "1,2", FEBRUARY, EARLY_APRIL, 2),
        (1, 2, None, APRIL, "SHOW", "2", EARLY_APRIL, None, 1),
        (7, 1, "Fair", MAY_EVE, "EVENT", "", MARCH, None, 1),
        (8, 1, "Late", parse_utc("2025-05-01"), "SHOW", "", EARLY_APRIL, None, 1),
    ],
    "member_history": [
        (1, 1, "Ada", "TRAINEE", FEBRUARY, LATE_MARCH, 1),
        (1, 2, "Ada", "CORE", LATE_MARCH, None, 1),
        (2, 1, "Bo", None, FEBRUARY, None, 3),
    ],
    "schedules_as_of": [
        (MARCH, 1, 1, None, APRIL, "1,2"),
        (MARCH, 2, None, "Gala", SHOW_DATE, "1,2,404"),
        (MARCH, 3, None, "Gala", SHOW_DATE, ""),
        (MARCH, 7, 2, "Fair", MAY_EVE, ""),
        (APRIL, 1, 3, None, APRIL, "1,2"),
        (APRIL, 7, 2, "Fair", MAY_EVE, ""),
        (parse_utc("2025-05-01"), 8, 5, "Late", parse_utc("2025-05-01"), ""),
    ],
    "publish_drift": [
        ("2025-03", 1, "differs", "title,members"),
        ("2025-03", 3, "only_stored", ""),
        ("2025-03", 6, "only_published", ""),
    ],
    "audit_published_files": [
        ("a/2025-03.json", "ok", 2, 0, 0, 0, 0),
        ("b/2025-03.json", "faulty", 2, 1, 1, 1, 2),
        ("a/index.json", "stray", *[None] * 5),
        ("a/2025-04.json", "unreadable", *[None] * 5),
    ],
    "member_centrality": [
        (1, 2, 2, round_significant(expected_hub_score())),
        *(
            (member_id, 1, 1, round_significant((1 - expected_hub_score()) / 2))
            for member_id in (2, 3)
        ),
    ],
    "stream_fetch_error_windows": [
        (parse_utc("2025-03-01T06:00"), "theater-shows", 1, 0, 0, 0.0),
        (parse_utc("2025-03-01T12:00"), "theater-shows", 2, 1, 1, 0.5),
        (parse_utc("2025-03-01T18:00"), "theater-shows", 2, 1, 1, 0.5),
        (parse_utc("2025-03-02T00:00"), "theater-shows", 2, 1, 1, 0.5),
        (parse_utc("2025-03-02T06:00"), "theater-shows", 1, 1, 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_query(name: str):
        return collect_rows(discover_queries()[name](spark, folder))

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == multiset(*EXPECTED[name])


def test_unreadable_dictionaries_are_quarantined(spark, folder, tmp_path):
    names_df = discover_queries()["load_member_dictionary"](
        spark, folder, f"{tmp_path}/out"
    )
    assert collect_rows(names_df.select("member_id", "name")) == multiset(
        (1, "Ada"), (3, None)
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == multiset(
        ("b/members.json", "unreadable_file"), ("c/members.json", "unreadable_file")
    )


def test_decoded_payloads_are_written_with_cast_members(spark, folder, tmp_path):
    discover_queries()["decode_detail_payloads"](spark, folder, f"{tmp_path}/out")
    output_df = spark.read.parquet(f"{tmp_path}/out").select("schedule_id", "members")
    assert collect_rows(output_df) == multiset((1, (make_member(5), make_member(4))))
