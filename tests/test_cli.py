import json

import pytest
from pyspark.sql import DataFrameReader

from callboard.cli import main
from callboard.jobs.store import open_state_store
from tests.support import (
    multiset,
    make_detail,
    links,
    make_listing,
    make_member,
    record,
    collect_rows,
    show,
)


def test_deployment_workflow_end_to_end(spark, make_tables, tmp_path, capsys):
    tables = make_tables(
        shows=[show(1)],
        listing_responses=[
            make_listing(run, f"C{run}", month=run) for run in (2, 3, 4)
        ],
        detail_responses=[make_detail(run, run, 7) for run in (2, 3, 4)],
        detail_records=[record(1, 5)],
    )
    state_args = ["--state", f"{tmp_path}/state"]
    api_dir = tmp_path / "api"
    sync_args = [*state_args, "--output", str(api_dir), "--data"]

    def run_and_read_published_ids(*args: str) -> list[int]:
        main(args)
        document = json.loads((api_dir / "schedules/2025-03.json").read_text())
        return [schedule[0] for schedule in document["schedules"]]

    main(["snapshot", *state_args, tables.folder])
    assert run_and_read_published_ids(
        "backfill", *sync_args, tables.folder, "--last", "2025-02"
    ) == [1, 2]
    assert run_and_read_published_ids(
        "sync", *sync_args, tables.folder, "--month", "2025-03"
    ) == [1, 2, 3]

    tables.listings.write.parquet(f"{tmp_path}/landed/listing_responses.parquet")
    tables.details.write.parquet(f"{tmp_path}/landed/detail_responses.parquet")
    assert run_and_read_published_ids("stream", *sync_args, f"{tmp_path}/landed") == [
        1,
        2,
        3,
        4,
    ]
    assert run_and_read_published_ids("apply", *sync_args, tables.folder) == [
        1,
        2,
        3,
        4,
        5,
    ]

    (tmp_path / "old").mkdir()
    (tmp_path / "old/2025-03.json").write_text(
        '{"schedules":[[6,"C","T",1741194000,"S",[]]]}'
    )
    main(["restore", *state_args, f"{tmp_path}/old"])
    assert run_and_read_published_ids("export", *state_args, str(api_dir)) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert (api_dir / "members/members.json").read_text() == '{"7":"M7"}'

    main(["unload", *state_args, f"{tmp_path}/plain"])
    assert spark.read.parquet(f"{tmp_path}/plain/shows.parquet").count() == 6
    messages_df = spark.read.parquet(f"{tmp_path}/plain/outbox.parquet")
    assert collect_rows(messages_df.select("run_id", "message_no")) == multiset(
        (1, 1), (3, 1), (4, 1)
    )

    assert run_and_read_published_ids(
        "retire", *state_args, "--output", str(api_dir)
    ) == [1, 2, 3, 4, 5, 6]
    capsys.readouterr()
    main(["unused", *state_args, "--keep", "1"])
    assert (
        f"{tmp_path}/state/commits/00000001.json"
        in capsys.readouterr().out.splitlines()
    )


def test_export_fails_without_writing_when_state_folder_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["export", "--state", f"{tmp_path}/typo", f"{tmp_path}/api"])
    assert not any(tmp_path.iterdir())


def test_snapshot_reads_from_jdbc_source(spark, make_tables, tmp_path, monkeypatch):
    tables = make_tables(
        shows=[show(3), show(9)], members=[make_member(1)], show_members=links(3, 1)
    )
    partitioned_reads = {}

    def fake_jdbc(
        _,
        url,
        table,
        column=None,
        lower_bound=None,
        upper_bound=None,
        num_partitions=None,
        *args,
        **options,
    ):
        """Simulate a database whose member type column is named ``kind``."""
        if column is not None:
            partitioned_reads[table] = column, lower_bound, upper_bound, num_partitions
            return tables.read(table).withColumnRenamed("member_type", "kind")
        name = table.split()[-2].rstrip(")")
        return spark.sql(
            f"SELECT * FROM {table.replace(name + ')', '{t})')}", t=tables.read(name)
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    main(
        [
            "snapshot",
            "--state",
            str(tmp_path),
            "--member-type-column",
            "kind",
            "jdbc:made-up",
        ]
    )

    assert partitioned_reads["shows"] == ("schedule_id", 3, 9, 8)
    assert collect_rows(
        open_state_store(spark, str(tmp_path)).latest().table("members")
    ) == multiset(make_member(1))


def test_query_prints_or_saves_results(spark, sample_dir, tmp_path, capsys):
    main(["query", "state_integrity_audit", "--data", sample_dir])
    assert "link_repeated" in capsys.readouterr().out
    main(
        [
            "query",
            "state_integrity_audit",
            "--data",
            sample_dir,
            "--save",
            f"{tmp_path}/audit",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 9


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "title_recap\n    The run of each exact title." in capsys.readouterr().out
