import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from callboard.filesystem import FileSystem
from callboard.jobs.restore import restore_from_archive
from callboard.jobs.store import open_state_store
from callboard.operators import archive
from callboard.operators.export import ExportCalendar, export_rows
from callboard.plans.publishing import (
    export_static_api,
    load_published_schedules,
    monthly_documents,
)
from callboard.sinks.documents import write_documents
from callboard.sinks.static_api import write_member_dictionary, write_months
from callboard.sources.monthly_files import read_monthly_files
from callboard.sources.static_api import read_files, read_member_dictionary, read_months
from callboard.sources.tables import Tables
from tests.support import parse_utc, multiset, links, make_member, collect_rows, show

# Synthetic values that resemble the surrounding JSON syntax.
EDGE_CASE_TEXTS = [
    None,
    "",
    " pad ",
    "]],[",
    "]]],[[",
    '","',
    "a,",
    "\\",
    "\\,",
    "]}",
    "♥🎭\n\x00",
    "null",
]


@pytest.fixture
def small_splits(spark):
    """Return a session that writes and reads even tiny files in multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "7")
    return session


def test_published_files_match_expected_content_exactly(make_tables, tmp_path):
    state = make_tables(
        shows=[
            show(9, "Twin", parse_utc("2024-01-31T17:00")),
            show(3, "Twin", parse_utc("2024-01-31T17:00"), kind=None),
            show(1, "Late", parse_utc("2024-01-31T17:00:00.5")),
            show(5, "Café", parse_utc("2024-01-01"), kind="EVENT", code=None),
            show(6, "Too early", parse_utc("2023-12-31T23:59:59")),
            show(7, "Undated", None),
        ],
        members=[make_member(10), make_member(9), (11, None, None)],
        show_members=links(9, 10, 9, 9, None) + links(3, 404),
    ).state

    assert write_months(export_rows(state), str(tmp_path)) == ["2024-01"]
    write_member_dictionary(state.members, str(tmp_path))

    files = (path for path in tmp_path.rglob("*") if path.is_file())
    assert {str(path.relative_to(tmp_path)): path.read_text() for path in files} == {
        "schedules/2024-01.json": '{"schedules":[[5,null,"Caf\\u00E9",1704067200,"E",[]],'
        '[3,"C3","Twin",1706720400,"S",[]],[9,"C9","Twin",1706720400,"S",[9,9,10]],'
        '[1,"C1","Late",1706720400,"S",[]]]}',
        "members/members.json": '{"9":"M9","10":"M10","11":null}',
    }


def test_predicted_sizes_match_written_files(spark, awkward_dir, tmp_path):
    export_static_api(spark, awkward_dir, output=str(tmp_path))
    files = {
        path.stem: path.read_bytes() for path in (tmp_path / "schedules").iterdir()
    }
    predicted_df = monthly_documents(spark, awkward_dir).select(
        "month_key", "tuples", "file_bytes"
    )
    assert collect_rows(predicted_df) == multiset(
        *(
            (month, len(json.loads(text)["schedules"]), len(text))
            for month, text in files.items()
        )
    )


def test_months_and_cutoff_use_configured_time_zone(make_tables):
    shows = [
        show(1, date=parse_utc("2023-12-31T17:00")),
        show(2, date=parse_utc("2024-01-31T17:00")),
    ]
    df = export_rows(
        make_tables(shows=shows).state, ExportCalendar(zone="Asia/Jakarta")
    )
    assert collect_rows(df.select("schedule_id", "month_key")) == multiset(
        (1, "2024-01"), (2, "2024-02")
    )


def test_overwriting_a_month_preserves_other_files(spark, make_tables, tmp_path):
    output_dir = tmp_path / "with space & 100%"
    (output_dir / "schedules").mkdir(parents=True)
    for name in ("2025-03.json", "2023-01.json", "index.html"):
        (output_dir / "schedules" / name).write_text("old")

    write_months(
        export_rows(make_tables(shows=[show(1)]).state), str(output_dir), ["2025-04"]
    )

    assert {
        path.name: path.read_text() for path in (output_dir / "schedules").iterdir()
    } == {
        "2025-03.json": '{"schedules":[[1,"C1","Gala",1741194000,"S",[]]]}',
        "2025-04.json": '{"schedules":[]}',
        "2023-01.json": "old",
        "index.html": "old",
    }
    assert read_months(spark, str(output_dir), ["2025-03", "2025-04"]).count() == 1
    with pytest.raises(
        PySparkException, match="malformed tuple in the file for 2023-01"
    ):
        read_months(spark, str(output_dir)).collect()

    parsed_df = archive.parse_monthly_files(read_files(spark, str(output_dir)))
    assert collect_rows(
        archive.sound_tuples(parsed_df).select("file_path", "schedule_id")
    ) == multiset(("schedules/2025-03.json", 1))
    assert collect_rows(archive.quarantined_tuples(parsed_df)) == multiset(
        ("schedules/2023-01.json", None, "unreadable_file"),
        ("schedules/index.html", None, "stray_file"),
    )


def test_empty_file_is_quarantined(spark, tmp_path):
    input_dir = tmp_path / "with space & 100%25"
    input_dir.mkdir()
    (input_dir / "2024-01.json").touch()
    (input_dir / "2024-02.json").write_text('{"schedules":[]}')
    assert (
        load_published_schedules(spark, "", str(input_dir), f"{tmp_path}/out").collect()
        == []
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_rows(quarantined_df) == multiset(
        ("2024-01.json", None, "unreadable_file")
    )


def test_split_reads_match_whole_file_reads(small_splits, tmp_path):
    # Synthetic documents, malformed in ways that could look valid when split at tuple boundaries.
    one_tuple = '[1,"C","T",0,"S",[2]]'
    three_tuples = ",".join([one_tuple] * 3)
    documents = [
        f'{{"schedules":[{three_tuples},7,{{"a":[[]]}},{three_tuples}]}}',
        f'{{"schedules":[{three_tuples}',
        f'{{"schedules":[{three_tuples}]}}]],[',
        f'{{"schedules":[{one_tuple}]}}]],[{{"schedules":[{one_tuple}]}}',
        f'{{"schedules":[{one_tuple}],"other":[{three_tuples}]}}',
        f'{{"schedules":[{three_tuples}],"schedules":[{one_tuple}]}}',
        f'{{"schedules":[{one_tuple},[1,"]],[","T",0,"S",[]]]}}',
        f"{three_tuples[1:]}]}}",
        '{"schedules":[]}',
    ]
    for month, document in enumerate(documents, start=1):
        (tmp_path / f"2024-{month:02d}.json").write_text(document)
    (tmp_path / "a+b é.json").write_text(documents[0])
    small_splits.conf.set("spark.sql.files.maxPartitionBytes", "60")

    whole_file_df = archive.parse_monthly_files(read_files(small_splits, str(tmp_path)))
    split_df = read_monthly_files(small_splits, str(tmp_path))

    assert split_df.filter("file_path = '2024-01.json'").count() == 5
    for select_tuples in (archive.sound_tuples, archive.quarantined_tuples):
        assert collect_rows(select_tuples(split_df)) == collect_rows(
            select_tuples(whole_file_df)
        )
    assert ("a+b é.json", None, "stray_file") in collect_rows(
        archive.quarantined_tuples(whole_file_df)
    )


@pytest.mark.parametrize("separators", [(",", ":"), (", ", ": ")])
def test_140_mb_monthly_file_is_fully_restored(spark, tmp_path, separators):
    (tmp_path / "old").mkdir()
    document = {
        "schedules": [
            [n, "C", "t" * 14_000, 1706720400, "S", [n]] for n in range(10_000)
        ]
    }
    (tmp_path / "old/2024-01.json").write_text(
        json.dumps(document, separators=separators)
    )
    store = open_state_store(spark, f"{tmp_path}/state")
    version = restore_from_archive(store, read_monthly_files(spark, f"{tmp_path}/old"))
    assert (version.table("shows").count(), version.log("quarantine").count()) == (
        10_000,
        0,
    )


def test_edge_case_titles_round_trip_across_splits(small_splits, make_tables, tmp_path):
    tables = make_tables(
        shows=[show(n, text, code=text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    )
    state = Tables(small_splits, tables.folder).state

    write_months(export_rows(state), str(tmp_path))

    document = json.loads((tmp_path / "schedules/2025-03.json").read_text("ascii"))
    assert [fields[1:3] for fields in document["schedules"]] == [
        [text, text] for text in EDGE_CASE_TEXTS
    ]
    actual_df = read_months(small_splits, str(tmp_path)).select("tuple_no", "title")
    assert collect_rows(actual_df) == multiset(*enumerate(EDGE_CASE_TEXTS, start=1))


def test_edge_case_names_round_trip_across_splits(small_splits, tmp_path):
    members = list(enumerate(EDGE_CASE_TEXTS, start=-2))
    members_df = small_splits.createDataFrame(members, "member_id bigint, name string")

    write_member_dictionary(members_df, str(tmp_path))

    document = json.loads((tmp_path / "members/members.json").read_text("ascii"))
    assert list(document.items()) == [
        (str(member_id), name) for member_id, name in members
    ]
    assert collect_rows(
        read_member_dictionary(small_splits, str(tmp_path))
    ) == multiset(*members)


@pytest.mark.parametrize("file_system", ["mount", "block store", "object store"])
def test_fragments_are_concatenated_on_each_file_system(
    small_splits, tmp_path, monkeypatch, file_system
):
    def fake_concatenate(_, target, sources):
        """Simulate HDFS concat, which requires all files to be in the same directory."""
        paths = [Path(path.removeprefix("file:")) for path in [target, *sources]]
        assert len({path.parent for path in paths}) == 1
        paths[0].write_bytes(b"".join(path.read_bytes() for path in paths))

    monkeypatch.setattr(FileSystem, "is_mounted", file_system == "mount")
    monkeypatch.setattr(
        FileSystem, "can_concatenate", lambda *_: file_system == "block store"
    )
    monkeypatch.setattr(FileSystem, "concatenate", fake_concatenate)
    fragments_df = small_splits.range(1_000).selectExpr(
        "id", "if(id = 0, 'small', 'large') AS file_name", "string(id) AS text"
    )

    write_documents(
        fragments_df,
        str(tmp_path),
        order=["id"],
        opening="[",
        closing="]",
        even_if_empty=["none"],
    )

    documents = {path.name: json.loads(path.read_text()) for path in tmp_path.iterdir()}
    assert documents == {"none": [], "small": [0], "large": list(range(1, 1_000))}


def test_nothing_is_published_without_shared_storage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(FileSystem, "entries", lambda *_: {})
    fragments_df = spark.sql("SELECT 1 AS id, 'a' AS file_name, '1' AS text")
    with pytest.raises(OSError, match="share that folder"):
        write_documents(
            fragments_df,
            str(tmp_path),
            order=["id"],
            opening="[",
            closing="]",
            even_if_empty=["a"],
        )
    assert not any(tmp_path.iterdir())
