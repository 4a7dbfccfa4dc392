"""End-to-end tests for the window job: outputs, late data, failure handling, shutdown and checkpoint recovery."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickmill.operators.decode import decode_clicks
from clickmill.operators.results import decode_results
from clickmill.operators.windows import Windows
from clickmill.plans import windows as plans
from clickmill.plans.sql_views import CLICKS_CTE
from clickmill.sources.lookup import load_lookup
from clickmill.sources.topics import FolderTopic
from clickmill.streaming.job import StreamJob, backlog_run, request_stop
from clickmill.streaming.saved_points import (
    read_open_windows,
    create_savepoint,
    start_from,
)
from clickmill.streaming.windows import (
    WindowOptions,
    register_temp_views,
    print_listed_minutes,
    print_rows,
    publish_sliding_totals,
    publish_wall_clock_counts,
    start_window_job,
)
from tests.statements import assert_matches_sql, run_statement
from tests.support import (
    FileStreamSource,
    CapturingPrinter,
    timestamp_at,
    get_parquet_mtimes,
    record,
    collect_sorted_rows,
    write_tables,
)


class WindowJobHarness:
    """Sources and sinks for one window job, with `/a` as the only URL in the lookup table."""

    def __init__(self, spark, folder):
        self.feed = FileStreamSource(spark, folder)
        self.counts, self.totals = (
            FolderTopic(spark, name, f"{folder}/{name}") for name in ("counts", "total")
        )
        self.printed = CapturingPrinter()
        self.lookup = f"{folder}/urls.csv"
        Path(self.lookup).write_text("/a\n")

    def start(self, job, **overrides):
        options = WindowOptions(**{"printer": self.printed, **overrides})
        return start_window_job(
            job, self.feed.stream(), self.lookup, self.counts, self.totals, options
        )

    def clicks(self):
        return decode_clicks(self.feed.stream())

    def published_totals(self):
        """Return a sorted (window end, total) pair for each published window."""
        return collect_sorted_rows(decode_results(self.totals.read()), "record_ts", "n")


@pytest.fixture
def setup(spark, folder):
    return WindowJobHarness(spark, folder)


@pytest.mark.parametrize("read_once", [True, False])
def test_job_writes_all_three_outputs_and_quarantines_bad_records(
    spark, folder, setup, read_once
):
    bad_record = record(3, time=500, record_value=b"made-up garbage")
    setup.feed.add(
        record(0, "/a", 1),
        record(1, "/a", 2, received=6),
        record(2, "/unlisted", 80),
        bad_record,
    )
    with backlog_run(spark, folder) as job:
        minutes_table = setup.start(job, read_once=read_once)
    source_queries = [
        query
        for query in job.queries
        if "feed_of" in query.lastProgress.sources[0].description
    ]
    assert len(source_queries) == (1 if read_once else 4)
    expected_payload = b'{"key":"/a","count":1}'
    assert collect_sorted_rows(
        setup.counts.read(), "record_ts", "record_key", "record_value"
    ) == [
        (5, b"/a", expected_payload),
        (10, b"/a", expected_payload),
    ]
    assert setup.published_totals() == [(5, 2), (10, 2)]
    assert collect_sorted_rows(minutes_table.read()) == [("/a", 0, 60, 59.999, 2)]
    assert [json.loads(line) for line in setup.printed] == [
        {
            "url": "/a",
            "window_start": "2025-04-01T00:00:00.000Z",
            "window_end": "2025-04-01T00:01:00.000Z",
            "window_rowtime": "2025-04-01T00:00:59.999Z",
            "url_count": 2,
        }
    ]
    assert collect_sorted_rows(
        spark.read.parquet(job.path("rejected")), "record_offset", "reason"
    ) == [(3, "not_json")]


def test_resumed_job_restores_window_state_without_duplicate_output(
    spark, folder, setup
):
    setup.feed.add(record(0, time=1), record(1, time=50))
    with backlog_run(spark, folder) as job:
        setup.start(job)
    first_run_mtimes = get_parquet_mtimes(setup.counts.path) | get_parquet_mtimes(
        setup.totals.path
    )
    setup.feed.add(record(2, time=51), record(3, time=200))
    for _ in range(2):
        with backlog_run(spark, folder) as job:
            minutes_table = setup.start(job)
    assert collect_sorted_rows(
        decode_results(setup.counts.read()), "record_ts", "n"
    ) == [(5, 1), (55, 2)]
    assert setup.published_totals() == [(5, 1), (10, 1), (55, 2), (60, 2)]
    assert collect_sorted_rows(minutes_table.read(), "window_start", "url_count") == [
        (0, 3)
    ]
    assert len(setup.printed) == 1
    assert first_run_mtimes.items() <= get_parquet_mtimes(folder).items()


def test_named_savepoint_can_be_restored_multiple_times(spark, folder, setup):
    setup.feed.add(record(0, time=1), record(1, time=50))
    with backlog_run(spark, f"{folder}/job") as job:
        setup.start(job)
    create_savepoint(job, f"{folder}/point")
    savepoint_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(folder, "point").rglob("*")
    }
    setup.feed.add(
        record(2, time=51), record(3, time=200), record(4, record_value=None)
    )
    for name in ("one", "other"):
        setup.totals = FolderTopic(spark, "total", f"{folder}/{name}/total")
        start_from(spark, f"{folder}/point", f"{folder}/{name}")
        with backlog_run(spark, f"{folder}/{name}") as job:
            minutes_table = setup.start(job)
        assert setup.published_totals() == [(55, 2), (60, 2)]
        assert collect_sorted_rows(
            minutes_table.read(), "window_start", "url_count"
        ) == [(0, 3)]
        assert collect_sorted_rows(
            spark.read.parquet(job.path("rejected")), "record_offset"
        ) == [(4,)]
    assert {
        path: path.stat().st_mtime_ns for path in Path(folder, "point").rglob("*")
    } == savepoint_mtimes
    with pytest.raises(FileExistsError):
        create_savepoint(job, f"{folder}/point")


def test_rollback_reports_which_run_closed_each_window_and_reads_each_topic_once(
    spark, folder, monkeypatch
):
    start = -timestamp_at(0).timestamp() - 600
    topics_read = []
    original_read = FolderTopic.read

    def spy_read(topic):
        topics_read.append(topic.path)
        return original_read(topic)

    first_batch = [record(0, "/a", start)] * 2 + [record(1, None, start + 80)]
    second_batch = [record(2, time=start + 150, record_value=None)]
    third_batch = [
        record(3, "/a", start, received=start + 250),
        record(4, "", start + 300),
    ]
    write_tables(
        folder,
        click_records=first_batch + second_batch + third_batch,
        url_lookup=[("/a",), ("/a",), ("",), (None,)],
    )
    monkeypatch.setattr(FolderTopic, "read", spy_read)
    assert collect_sorted_rows(
        plans.saved_point_rollback(spark, folder).drop("window_start")
    ) == [
        (1, "counts", "/a", start + 5, 2),
        (1, "stdout", "/a", start + 60, 4),
        (1, "total", None, start + 5, 2),
        (1, "total", None, start + 10, 2),
        (3, "counts", "/a", start + 255, 1),
        (3, "counts", "null", start + 85, 1),
        (3, "total", None, start + 85, 1),
        (3, "total", None, start + 90, 1),
    ]
    assert len(topics_read) == len(set(topics_read)) == 4


def test_live_job_reads_incrementally_without_staging_clicks_by_default(
    spark, folder, setup
):
    with StreamJob(spark, f"{folder}/job", checkpoint_seconds=0.1) as job:
        setup.start(job)
        for trigger in range(5):
            setup.feed.add(record(trigger, time=100 * trigger))
            for query in job.queries:
                query.processAllAvailable()
    progress_updates = [
        progress for query in job.queries for progress in query.recentProgress
    ]
    assert max(progress.numInputRows for progress in progress_updates) == 1
    assert {path.name for path in Path(job.folder).iterdir()} <= {
        "checkpoints",
        "listed_minutes",
        "rejected",
    }
    assert (
        not get_parquet_mtimes(job.path("rejected"))
        and read_open_windows(spark, job.folder).count() == 4
    )


def test_counts_windows_before_unix_epoch(spark, folder, setup):
    epoch = -timestamp_at(0).timestamp()
    setup.feed.add(
        record(0, time=epoch - 0.001), record(1, time=epoch - 100), record(2, time=0)
    )
    with backlog_run(spark, folder) as job:
        minutes_table = setup.start(job)
    assert collect_sorted_rows(minutes_table.read(), "window_end", "url_count") == [
        (epoch - 60, 1),
        (epoch, 1),
    ]
    assert setup.published_totals() == [(epoch + end, 1) for end in (-95, -90, 0, 5)]
    assert collect_sorted_rows(setup.counts.read(), "record_ts") == [
        (epoch - 95,),
        (epoch,),
    ]


@pytest.mark.parametrize("read_once", [True, False])
def test_resuming_with_different_read_once_setting_raises(
    spark, folder, setup, read_once
):
    with backlog_run(spark, folder) as job:
        setup.start(job, read_once=read_once)
    assert read_open_windows(spark, folder).isEmpty()
    with pytest.raises(ValueError, match=f"read_once={read_once}"), backlog_run(
        spark, folder
    ) as job:
        setup.start(job, read_once=not read_once)


def test_late_click_is_dropped_only_from_closed_windows_and_their_state_is_evicted(
    spark, folder, setup
):
    for event_times in ([1, 34.999], [9, 4, 14], [100]):
        setup.feed.add(*(record(0, time=time) for time in event_times))
        with backlog_run(spark, folder) as job:
            publish_sliding_totals(job, setup.clicks(), setup.totals)
    assert setup.published_totals() == [
        (5, 1),
        (10, 1),
        (15, 2),
        (20, 1),
        (35, 1),
        (40, 1),
    ]
    assert collect_sorted_rows(read_open_windows(spark, folder), "window_end") == [
        (105,),
        (110,),
    ]


@pytest.mark.parametrize(("read_once", "queries"), [(True, 5), (False, 4)])
def test_sink_failure_stops_all_queries(spark, folder, setup, read_once, queries):
    def failing_printer(_):
        raise OSError("the printer is out of order")

    setup.feed.add(record(0))
    with StreamJob(spark, folder) as job:
        setup.start(job, printer=failing_printer, read_once=read_once)
        with pytest.raises(StreamingQueryException, match="out of order"):
            job.wait()
        assert len(job.queries) == queries
        assert not any(query.isActive for query in job.queries)


def test_strict_job_fails_on_bad_record(spark, folder, setup):
    setup.feed.add(record(7, record_value=None))
    with pytest.raises(
        StreamingQueryException, match="partition 0 at offset 7"
    ), backlog_run(spark, folder) as job:
        setup.start(job, fail_on_bad=True)


def test_live_job_stops_on_request_and_ignores_stale_request_on_resume(
    spark, folder, setup
):
    setup.feed.add(record(0, time=1))
    with StreamJob(spark, folder, checkpoint_seconds=0.2) as job:
        publish_sliding_totals(job, setup.clicks(), setup.totals)
        request_stop(spark, folder)
        job.wait()
    setup.feed.add(record(1, time=2), record(2, time=30))
    with backlog_run(spark, folder) as job:
        publish_sliding_totals(job, setup.clicks(), setup.totals)
    assert setup.published_totals() == [(5, 2), (10, 2)]


def test_wall_clock_counts_flush_last_window_when_idle_without_duplicates(
    spark, folder, setup
):
    options = WindowOptions(Windows(count=2))
    for urls in (["/a", "/a", "/b"], ["/a"]):
        setup.feed.add(*(record(0, url) for url in urls))
        with StreamJob(spark, folder) as job:
            publish_wall_clock_counts(job, setup.clicks(), setup.counts, options)
            job.drain()
    published_rows = collect_sorted_rows(
        decode_results(setup.counts.read()), "record_ts", "url", "n"
    )
    assert [row[1:] for row in published_rows] == [("/a", 2), ("/b", 1), ("/a", 1)]
    assert published_rows[0][0] == published_rows[1][0] < published_rows[2][0]
    assert all(end % 2 == 0 for end, *_ in published_rows)


def test_lookup_is_read_only_once(spark, folder, setup):
    lookup = load_lookup(spark, setup.lookup)
    Path(setup.lookup).write_text("/b\n")
    setup.feed.add(record(0, "/a"), record(1, "/b"), record(2, "/b", 80))
    with backlog_run(spark, folder) as job:
        minutes_table = print_listed_minutes(
            job, setup.clicks(), lookup, WindowOptions(printer=setup.printed)
        )
    assert collect_sorted_rows(minutes_table.read(), "url") == [("/a",)]


def test_temp_views_support_sql_joins_and_window_aggregation(spark, folder, setup):
    setup.feed.add(record(0, "/a", 1), record(1, "/a", 2), record(2, "/unlisted", 80))
    register_temp_views(setup.clicks(), load_lookup(spark, setup.lookup))
    minute_counts_df = spark.sql(
        """SELECT url, window.start, count(*) AS clicks FROM clicks JOIN url_lookup USING (url)
           GROUP BY url, window(event_time, '60 seconds')"""
    )
    with backlog_run(spark, folder) as job:
        table = print_rows(job, "answer", minute_counts_df, setup.printed)
    assert collect_sorted_rows(table.read()) == [("/a", 0, 2)]


def test_published_sliding_totals_match_reference_sql(spark, odd_data):
    published_df = plans.sliding_total_to_topic(spark, odd_data)
    expected_sql = f"""WITH {CLICKS_CTE}
        SELECT window_start, window_end, count(*) AS total, json_object('total', total)::VARCHAR AS record_value
        FROM closed_slides GROUP BY window_start, window_end"""
    assert_matches_sql(published_df.drop("record_key"), expected_sql, odd_data)
    assert (
        len(
            {
                uuid.UUID(key)
                for (key,) in collect_sorted_rows(published_df, "record_key")
            }
        )
        == published_df.count()
    )


def test_wall_clock_counts_sum_to_total_clicks_per_url(spark, odd_data):
    url_totals = collect_sorted_rows(plans.url_counts_wall_clock(spark, odd_data))
    expected = run_statement(
        f"WITH {CLICKS_CTE} SELECT url, count(*) AS clicks FROM clicks GROUP BY url",
        odd_data,
    )
    assert [row[:2] for row in url_totals] == collect_sorted_rows(expected)
    assert all(
        1 <= window_count <= click_count for _, click_count, window_count in url_totals
    )
