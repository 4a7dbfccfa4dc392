"""End-to-end CLI tests that use folder-backed topics instead of Kafka."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickmill.audits.log import consumer_lag
from clickmill.cli import main
from clickmill.operators.sketches import COUNT_MIN_DEPTH
from clickmill.plans.catalogue import discover_plans
from clickmill.streaming.results import CommitStore
from tests.support import (
    make_arrow_table,
    timestamp_at,
    date_at,
    make_history_row,
    record,
    make_request,
    make_result_record,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def clickmill(spark, tmp_path):
    """Yield a CLI runner that expands `@` to the test's temp directory, whose lookup file contains only `/a`."""
    (tmp_path / "urls.csv").write_text("/a\n")
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    yield lambda command, *extra_args: main(
        [*command.replace("@", f"{tmp_path}/").split(), *extra_args]
    )
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


@pytest.fixture
def stored(spark, folder):
    return lambda path, *columns: collect_sorted_rows(
        spark.read.parquet(f"{folder}/{path}"), *columns
    )


@pytest.fixture
def published(clickmill, folder):
    clicks = [
        make_history_row(1),
        make_history_row(2),
        make_history_row(3, None),
        make_history_row(400, "/b"),
    ]
    write_tables(folder, click_history=clicks)
    clickmill("publish @click_history.parquet --topics @topics --folder @publisher")


def test_clicks_flow_from_publisher_through_window_job_to_consumer(
    clickmill, published, stored, capsys
):
    clickmill(
        "windows --topics @topics --lookup @urls.csv --folder @job --backlog --read-once"
    )
    clickmill("consume tail --topics @topics --folder @consumer --backlog")
    expected_payloads = [
        '{"key":"/a","count":2}',
        '{"key":"/b","count":1}',
        '{"total":2}',
        '{"total":2}',
    ]
    assert [
        payload for (payload,) in stored("consumer/payloads", "payload")
    ] == expected_payloads
    assert stored("job/listed_minutes", "url", "window_start", "url_count") == [
        ("/a", 0, 2)
    ]
    clickmill("backfill @job/decoded --lookup @urls.csv --folder @redone")
    assert stored("redone/totals", "window_end", "total") == [
        (5, 2),
        (10, 2),
        (405, 1),
        (410, 1),
    ]
    clickmill("status --folder @job")
    assert "|total|2|2|2025-04-0100:06:45|" in capsys.readouterr().out.replace(" ", "")


def test_streaming_jobs_and_sql_run_on_same_topic(clickmill, published, stored):
    common_args = "--topics @topics --folder @job --backlog"
    clickmill(f"stream archive leaders {common_args}")
    clickmill(f"listed clicks silences --lookup @urls.csv {common_args}")
    clickmill(
        f"sql --lookup @urls.csv {common_args}",
        "SELECT url FROM clicks ANTI JOIN url_lookup USING (url)",
    )
    assert len(stored("job/archive", "record_value")) == 3
    assert stored("job/leaderboard", "url", "clicks") == [("/a", 2)]
    assert stored("job/listed_clicks", "event_time") == [(1,), (2,)]
    assert stored("job/silences") == [("/a", 2, 302)]
    assert stored("job/answer", "url") == [("/b",)]


def test_loaders_count_each_folder_topic_record_once(clickmill, published, stored):
    for publish_count in (1, 2):
        clickmill("batch daily-counts @topics/clicks --folder @daily")
        clickmill(
            "stream validate deduplicate --topics @topics --folder @job --backlog"
        )
        assert stored("daily/daily_counts", "url", "clicks") == [
            ("/a", 2 * publish_count),
            ("/b", publish_count),
        ]
        assert (
            len(stored("job/clicks", "url"))
            == len(set(stored("job/records", "record_offset")))
            == 3 * publish_count
        )
        clickmill("publish @click_history.parquet --topics @topics --folder @publisher")


def test_results_load_into_tables_and_consumer_group_prints_each_once(
    clickmill, published, stored, spark, folder
):
    clickmill(
        "windows --topics @topics --lookup @urls.csv --folder @job --backlog --save-to @point"
    )
    clickmill(
        "consume tables tail --topics @topics --folder @first --commits @group --from-start --backlog"
    )
    assert stored("first/counts", "url", "n") == [("/a", 2), ("/b", 1)]
    assert stored("first/totals", "n") == [(2,), (2,)]
    assert len(stored("first/payloads")) == 4

    clickmill("publish @click_history.parquet --topics @topics --folder @publisher")
    clickmill(
        "windows --topics @topics --lookup @urls.csv --folder @moved --backlog --start-from @point"
    )
    commits_df = CommitStore(spark, f"{folder}/group").read()
    counts_df = spark.read.parquet(f"{folder}/topics/counts")
    assert (
        sum(
            lag
            for (lag,) in collect_sorted_rows(
                consumer_lag(commits_df, counts_df), "unread"
            )
        )
        == 2
    )
    clickmill(
        "consume tail --topics @topics --folder @second --commits @group --backlog"
    )
    assert stored("second/payloads", "payload") == [
        ('{"key":"/a","count":2}',),
        ('{"key":"/b","count":1}',),
    ]


def test_stdout_clicks_are_forwarded_to_topic(clickmill, tmp_path, stored):
    (tmp_path / "lines").mkdir()
    write_tables(
        tmp_path / "lines",
        stdout_lines=[
            (1, "north", timestamp_at(9), "2025-04-01T00:00:01.000Z click /a")
        ],
    )
    clickmill("forward @lines --topics @topics --folder @job --backlog")
    assert stored("topics/clicks", "record_key", "record_ts") == [(b'"/a"', 1)]


def test_batch_jobs_persist_state_across_runs(clickmill, folder, stored):
    write_tables(
        folder,
        click_history=[make_history_row(1)],
        click_records=[record(0)],
        web_requests=[make_request(0, 0)],
    )
    clickmill("batch start-counts @click_history.parquet --folder @merged")
    for _ in range(2):
        clickmill("batch merge-counts @click_records.parquet --folder @merged")
        clickmill("batch web-logs @web_requests.parquet --folder @logs")
    clickmill(
        "backfill @click_history.parquet --lookup @urls.csv --folder @windows --count-seconds 30"
    )
    assert stored("merged/daily_counts", "click_day", "clicks", "outcome") == [
        (date_at(0), 2, "updated")
    ]
    assert stored("logs", "request_id") == [(0,)]
    assert stored("windows/counts", "window_end", "clicks") == [(30, 1)]


@pytest.mark.parametrize(
    ("job", "form", "row", "table", "rows"),
    [
        ("daily-counts", "click_records", record(0), "daily_counts", 1),
        (
            "stdout-lines",
            "stdout_lines",
            (1, None, timestamp_at(0), "started"),
            "others",
            1,
        ),
        (
            "list-editions",
            "lookup_file_lines",
            (1, timestamp_at(0), "/a"),
            "periods/v*",
            1,
        ),
        ("retention", "click_history", make_history_row(0), "", 1),
        ("click-sketches", "click_history", make_history_row(0), "", COUNT_MIN_DEPTH),
        ("visitor-sketches", "web_requests", make_request(0, 0), "", 1),
    ],
)
def test_batch_job_is_idempotent(
    clickmill, folder, stored, job, form, row, table, rows
):
    write_tables(folder, **{form: [row]})
    for _ in range(2):
        clickmill(f"batch {job} @{form}.parquet --folder @job")
    assert len(stored(f"job/{table}")) == rows


def test_strict_load_exits_with_error_on_invalid_record(clickmill, folder, stored):
    write_tables(
        folder, click_records=[record(0), record(1, record_value=None), record(2)]
    )
    with pytest.raises(SystemExit, match="bad record"):
        clickmill("batch strict-load @click_records.parquet --folder @load")
    assert stored("load/clicks", "record_offset") == [(0,)]


def test_plans_are_listed_and_run(clickmill, folder, stored, capsys):
    clickmill("plans")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_plans()
    )
    write_tables(folder, click_records=[record(0)])
    clickmill("run click_decode @ --output @decoded")
    assert stored("decoded", "url") == [("/a",)]


def test_parallel_tasks_in_subprocess_print_lines_without_interleaving(folder):
    lines = {f"payload {i} {'é' * (i % 90)} end" for i in range(20_000)}
    table_path = Path(folder, "result_records.parquet")
    table_path.mkdir()
    for part in range(4):
        records = [
            make_result_record(0, line.encode()) for line in sorted(lines)[part::4]
        ]
        pq.write_table(
            make_arrow_table("result_records", records), table_path / f"{part}.parquet"
        )
    command = [
        sys.executable,
        "-m",
        "clickmill",
        "run",
        "result_tail",
        folder,
        "--output",
        f"{folder}/kept",
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert lines <= set(result.stderr.decode(errors="replace").splitlines())
