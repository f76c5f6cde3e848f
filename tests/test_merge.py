"""Compare the set-based merge with a reference implementation that applies records sequentially."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from callboard.jobs.merge import apply_records, write_change_sets
from callboard.jobs.store import STATE_TABLES, open_seeded_store
from callboard.sinks.versions import Version
from tests.awkward_data import generate_edge_case_tables
from tests.support import collect_rows, run_sql_query


def reference_merge(data: dict, accepted: Counter) -> dict[str, Counter]:
    shows, members = (
        {row[0]: row for row in data[name]} for name in ("shows", "members")
    )
    links, casts = data["show_members"], {
        row[0]: row[-1] or [] for row in data["detail_records"]
    }
    for record_id, _, schedule_id, code, *values, _ in sorted(accepted):
        shows[schedule_id] = (*shows.get(schedule_id, (schedule_id, code))[:2], *values)
        new_links = {(schedule_id, member[0]) for member in casts[record_id]}
        if new_links != {
            link for link in links if link[0] == schedule_id and link[1] is not None
        }:
            links = [link for link in links if link[0] != schedule_id] + list(new_links)
            members |= {member[0]: member for member in casts[record_id]}
    return dict(
        zip(STATE_TABLES, map(Counter, (shows.values(), members.values(), links)))
    )


def collect_state_tables(version: Version) -> dict[str, Counter]:
    return {name: collect_rows(version.table(name)) for name in STATE_TABLES}


@pytest.mark.parametrize(("seed", "cuts"), [(2, []), (3, [200, 600])])
def test_ordered_batches_match_sequential_merge(make_tables, tmp_path, seed, cuts):
    data = generate_edge_case_tables(seed)
    tables = make_tables(**data)
    store = open_seeded_store(tables, str(tmp_path))

    for low, high in zip([-1_000, *cuts], [*cuts, 1_000]):
        apply_records(
            store, tables.records.filter(F.col("record_id").between(low, high - 1))
        )

    _, accepted = run_sql_query("accepted_records", tables.folder)
    _, rejected = run_sql_query("rejected_records", tables.folder)
    assert collect_state_tables(store.latest()) == reference_merge(data, accepted)
    assert collect_rows(store.latest().log("record_rejects")) == rejected


def test_merge_is_idempotent_for_shows_and_links(make_tables, tmp_path):
    tables = make_tables(**generate_edge_case_tables(4))
    store = open_seeded_store(tables, str(tmp_path))
    initial, replayed = (
        collect_state_tables(apply_records(store, tables.records)) for _ in range(2)
    )
    assert (replayed["shows"], replayed["show_members"]) == (
        initial["shows"],
        initial["show_members"],
    )


def test_applying_change_sets_to_replica_matches_reference_merge(make_tables, tmp_path):
    data = generate_edge_case_tables(5)
    tables = make_tables(**data)
    expected = reference_merge(
        data, run_sql_query("accepted_records", tables.folder)[1]
    )

    change_sets = write_change_sets(tables.records, tables.state, str(tmp_path))

    for name in ("shows", "members"):
        replica = {row[0]: row for row in data[name]}
        replica |= {row[0]: row[:-1] for row in collect_rows(change_sets[name])}
        assert Counter(replica.values()) == expected[name]
    inserted, deleted = (
        {
            row[:-1]
            for row in collect_rows(change_sets["show_members"])
            if row[-1] == operation
        }
        for operation in ("insert", "delete")
    )
    mismatches = (set(data["show_members"]) - deleted | inserted) ^ set(
        expected["show_members"]
    )
    assert all(member_id is None for _, member_id in mismatches)
