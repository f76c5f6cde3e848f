"""Compare every query that has an exact result with its independent SQL implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from callboard.plans.catalogue import discover_queries
from callboard.plans.sql import list_sql_queries
from tests.support import collect_rows, run_sql_query

# Queries with a separate code path for hot keys.
SKEW_HANDLING_QUERIES = [
    "daily_sync",
    "refetch_queue",
    "compact_landed_details",
    "delisted_codes",
    "message_outbox",
    "change_classification",
    "apply_records",
    "silent_changes",
    "id_collisions",
    "roster_wipes",
    "events_left_scope",
    "schedule_history",
    "member_history",
    "late_roster_corrections",
    "reverted_changes",
    "cast_substitutions",
    "audit_published_files",
    "twin_schedules",
    "schedule_identity_groups",
    "similar_rosters",
    "stream_change_feed",
    "payload_key_drift",
    "decode_detail_payloads",
    "rejected_items",
    "fetch_health_daily",
    "upsert_members",
    "stream_late_landings",
    "merge_and_notify",
]

CASES = [
    *((name, "spark", "sample_dir") for name in list_sql_queries()),
    *((name, "spark", "awkward_dir") for name in list_sql_queries()),
    *((name, "spark", "empty_dir") for name in list_sql_queries()),
    *((name, "skewed_spark", "awkward_dir") for name in SKEW_HANDLING_QUERIES),
]


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected case. Cases run concurrently as each leaves most cores idle."""

    def run_query(name, spark, data_dir):
        result_df = discover_queries()[name](spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    tests = (item for item in request.session.items if item.parent is request.node)
    selected = [test.callspec.params["case"] for test in tests]
    fixtures = {
        name: request.getfixturevalue(name) for case in selected for name in case[1:]
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(run_query, case[0], *map(fixtures.get, case[1:]))
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(case, results, request):
    name, _, data_fixture = case
    expected_columns, expected_rows = run_sql_query(
        name, request.getfixturevalue(data_fixture)
    )
    columns, rows = results[case].result()
    assert columns == expected_columns
    assert (rows - expected_rows, expected_rows - rows) == ({}, {})
