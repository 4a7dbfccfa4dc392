"""Test edge cases of individual streaming jobs: gap boundaries, late duplicates, tombstones and consumer offsets."""

from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from clickmill.functions.records import get_last_header
from clickmill.operators.decode import decode_clicks
from clickmill.operators.lists import materialize_lookup
from clickmill.operators.positions import get_latest_commits
from clickmill.sources.replay import split_equal_intervals, replay
from clickmill.sources.tables import stream_table
from clickmill.sources.topics import FolderTopic
from clickmill.streaming import alerts, ingest, results, serving
from clickmill.streaming.job import backlog_run
from tests.support import (
    FileStreamSource,
    CapturingPrinter,
    timestamp_at,
    frame,
    record,
    make_result_record,
    collect_sorted_rows,
    write_tables,
)

MICROSECOND = 0.000001


@pytest.fixture
def deliver(spark, folder):
    """Return a helper that runs a job once per input batch and returns the result of its last start."""

    def run_batches(table_name, start_job, *batches):
        source = FileStreamSource(spark, folder, table_name)
        for rows in batches:
            source.add(*rows)
            with backlog_run(spark, folder) as job:
                result = start_job(job, source.stream())
        return result

    return run_batches


def spike_alerts(job, records):
    return alerts.alert_on_spikes(job, decode_clicks(records))


@pytest.mark.parametrize("newest_url", ["/unlisted", ""])
def test_inactivity_alert_fires_once_per_gap_without_further_clicks_on_url(
    spark, deliver, newest_url
):
    lookup = materialize_lookup(
        frame(spark, "url_lookup", [("/a",), ("/a",), ("/b",), ("/never",), ("",)])
    )
    clicks = [
        ("", 0),
        ("/a", 0),
        ("/a", 300),
        ("/a", 600 + MICROSECOND),
        ("/b", 700),
        (newest_url, 1020),
    ]

    def start_job(job, records):
        return alerts.alert_on_silence(job, decode_clicks(records), lookup)

    table = deliver(
        "click_records", start_job, [record(0, url, time) for url, time in clicks]
    )
    assert collect_sorted_rows(table.read()) == [
        ("/a", 300, 600),
        ("/a", 600 + MICROSECOND, 900 + MICROSECOND),
    ]


def test_spike_baseline_covers_preceding_ten_minutes_across_restarts(deliver):
    def make_minute_batch(minute, click_count):
        return [record(0, "/a", 60 * minute)] * click_count + [
            record(0, "/tick", 60 * minute + 80)
        ]

    table = deliver(
        "click_records",
        spike_alerts,
        make_minute_batch(0, 21),
        make_minute_batch(10, 10),
        make_minute_batch(11, 10) + make_minute_batch(12, 10),
    )
    assert collect_sorted_rows(table.read()) == [
        ("/a", 0, 21, 0),
        ("/a", 660, 10, 10),
        ("/a", 720, 10, 20),
    ]


def test_spike_alerts_explode_minute_counts_only_after_last_shuffle(
    spark, folder, capsys
):
    source = FileStreamSource(spark, folder)
    source.add(record(0), record(1, time=80))
    with backlog_run(spark, folder) as job:
        spike_alerts(job, source.stream())
    job.queries[0].explain()
    last_stage, *earlier_stages = capsys.readouterr().out.split("Exchange")
    assert len(earlier_stages) == 2 and "explode" in last_stage
    assert not any("Expand" in stage or "explode" in stage for stage in earlier_stages)


def test_spike_alerts_count_duplicates_and_edge_case_urls_but_skip_null_timestamps_and_payloads(
    deliver,
):
    before_1970 = -timestamp_at(0).timestamp() - 60
    clicks = [
        record(0, None),
        record(1, ""),
        record(2, {}),
        record(3, "/old", before_1970),
    ]
    invalid_records = [record(4, record_ts=None), record(5, record_value=None)]
    table = deliver(
        "click_records",
        spike_alerts,
        (clicks + invalid_records) * 10 + [record(6, time=80)],
    )
    assert collect_sorted_rows(table.read()) == [
        ("", 0, 20, 0),
        ("/old", before_1970, 10, 0),
        ("null", 0, 10, 0),
    ]


@pytest.mark.parametrize(("newest", "closed"), [(139.999, 1), (140, 2)])
def test_adjacent_windows_alert_separately_on_close_and_late_clicks_do_not_affect_baseline(
    deliver, newest, closed
):
    first_batch = [record(0, time=60 - MICROSECOND), record(1, time=60)] * 10 + [
        record(2, "/tick", 80)
    ]
    table = deliver(
        "click_records",
        spike_alerts,
        first_batch,
        [record(3, time=0), record(4, "/tick", newest)],
    )
    assert (
        collect_sorted_rows(table.read())
        == [("/a", 0, 10, 0), ("/a", 60, 10, 10)][:closed]
    )


@pytest.mark.parametrize(
    ("table", "start", "row", "state"),
    [
        (
            "click_records",
            spike_alerts,
            lambda day: record(day, time=day * 86_400),
            {"operatorId": 1},
        ),
    ],
)
def test_state_store_stays_bounded_across_runs(
    spark, tmp_path, deliver, table, start, row, state
):
    deliver(table, start, *([row(day)] for day in range(4)))
    (checkpoint,) = tmp_path.glob("checkpoints/*")
    assert (
        1 <= spark.read.format("statestore").load(str(checkpoint), **state).count() <= 2
    )


def test_redelivered_records_are_deduplicated_regardless_of_age(deliver):
    records = [
        record(offset, time=-86_400 * offset, partition=offset % 2)
        for offset in range(9)
    ]
    table = deliver(
        "click_records",
        ingest.store_records_once,
        records[:6] * 2,
        records[3:],
        records[:1],
    )
    assert collect_sorted_rows(table.read(), "record_offset", "record_value") == [
        (row["record_offset"], row["record_value"]) for row in records
    ]


def test_archive_is_partitioned_by_hour_and_replays_unchanged(spark, tmp_path, deliver):
    headers = [{"hdr_key": "site", "hdr_value": b"\xff"}]
    records = [
        record(0, received=-1, headers=headers),
        *[record(1, received=3600, record_value=None)] * 2,
    ]
    archive = deliver("click_records", ingest.archive_records, records)
    partition_dirs = sorted(
        str(path.relative_to(archive.path))
        for path in tmp_path.glob("archive/received_day=*/*")
    )
    assert partition_dirs == [
        "received_day=2025-03-31/received_hour=23",
        "received_day=2025-04-01/received_hour=1",
    ]
    with backlog_run(spark, str(tmp_path / "replay")) as job:
        replayed = job.append(
            "records", FolderTopic(spark, "clicks", archive.path).stream()
        )
    assert (
        replayed.read().sort("record_offset").collect()
        == frame(spark, "click_records", records).collect()
    )


def test_stdout_line_is_forwarded_once_despite_late_redelivery(spark, folder, deliver):
    topic = FolderTopic(spark, "clicks", f"{folder}/clicks")
    first, second = (
        (line_id, site, timestamp_at(0), "2025-04-01T00:00:01.900Z click /a")
        for line_id, site in enumerate("xy")
    )
    deliver(
        "stdout_lines",
        lambda job, lines_df: ingest.forward_stdout_clicks(job, lines_df, topic),
        [second, second, (7, None, timestamp_at(0), "started")],
        [first, second],
    )
    forwarded_df = decode_clicks(topic.read()).withColumn(
        "site", get_last_header(col("headers"), "site")
    )
    assert collect_sorted_rows(forwarded_df, "site", "url", "click_time") == [
        (site, "/a", int(timestamp_at(1).timestamp())) for site in "xy"
    ]


def test_stale_count_does_not_overwrite_newer_count_or_tombstone(deliver):
    newer = [
        make_result_record(5, {"count": 5}, key=b"/kept", time=9),
        make_result_record(6, None, key=b"/deleted", time=9),
    ]
    older = [
        make_result_record(7, {"count": 1}, key=key, time=8)
        for key in (b"/kept", b"/deleted")
    ]
    ignored = [
        make_result_record(8, {"count": "x"}, key=b"/kept", time=10),
        make_result_record(9, {"count": 1}, key=None),
    ]
    table = deliver(
        "result_records", serving.keep_latest_counts, newer, older + ignored
    )
    assert collect_sorted_rows(serving.get_active_counts(table)) == [("/kept", 5, 9)]


def test_popularity_decays_with_ten_minute_half_life_and_handles_multi_year_gaps(
    deliver,
):
    def start_job(job, records):
        return serving.keep_popularity(job, decode_clicks(records))

    first_batch = [record(0, time=1200), record(1, time=-1e8)]
    second_batch = [record(2, time=0), record(3, time=600)]
    assert collect_sorted_rows(
        deliver("click_records", start_job, first_batch, second_batch).read()
    ) == [("/a", 1200, pytest.approx(1.75))]


def test_tail_prints_payloads_and_reports_invalid_utf8(deliver):
    printed = CapturingPrinter()
    records = [
        make_result_record(0, b"one"),
        make_result_record(1, b"\xff", "total"),
        make_result_record(2, None),
        make_result_record(3, b"beat", "heartbeat"),
    ]
    deliver(
        "result_records",
        lambda job, stream: results.tail_results(job, stream, printed),
        records,
    )
    assert sorted(printed) == [
        "",
        "one",
        "payload is not UTF-8: topic total, partition 0, offset 1",
    ]


def test_consumer_group_resumes_from_latest_commit_then_from_stored_offsets(
    spark, deliver
):
    commit_rows = [
        ("1", "counts", 0, 9, timestamp_at(0)),
        ("1", "counts", 0, 2, timestamp_at(1)),
        ("2", "counts", 1, 0, timestamp_at(0)),
    ]
    commits_df = frame(spark, "offset_commits", commit_rows)
    printed = CapturingPrinter()

    def make_records(*partition_offsets):
        return [
            make_result_record(
                offset, f"{partition}:{offset}".encode(), partition=partition
            )
            for partition, offset in partition_offsets
        ]

    def start_job(job, stream):
        return results.tail_results_as_group(job, stream, commits_df, "1", printed)

    consumer = deliver(
        "result_records",
        start_job,
        make_records((0, 1), (0, 2), (0, 2), (1, 4)),
        make_records((0, 2), (0, 3), (1, 5)),
    )
    assert sorted(printed) == ["0:2", "0:3", "1:5"]
    assert collect_sorted_rows(get_latest_commits(consumer.positions.latest())) == [
        ("1", "counts", 0, 4),
        ("1", "counts", 1, 6),
    ]


def test_partition_added_after_start_is_consumed_from_earliest_offset(spark, deliver):
    printed = CapturingPrinter()
    new_partition_records = [
        make_result_record(offset, str(offset).encode(), partition=1)
        for offset in range(3)
    ]

    def start_job(job, stream):
        return results.tail_results_as_group(
            job, stream, frame(spark, "offset_commits", []), "1", printed
        )

    deliver(
        "result_records",
        start_job,
        [make_result_record(0, b"before the start")],
        new_partition_records[:2],
        new_partition_records[2:],
    )
    assert sorted(printed) == ["0", "1", "2"]


@pytest.mark.parametrize(
    ("stretches", "expected"),
    [
        (split_equal_intervals(3), [[0, 1], [2, 3], [4, 5, 6]]),
        (
            [(Fraction(0), Fraction(2, 3)), (Fraction(1, 3), Fraction(1))],
            [[0, 1, 2, 3], [2, 3, 4, 5, 6]],
        ),
    ],
)
def test_replay_delivers_one_interval_per_run_and_assigns_boundary_rows_to_later_interval(
    spark, folder, stretches, expected
):
    write_tables(
        folder, click_records=[record(second, time=second) for second in range(7)]
    )
    batches = []
    for stream in replay(spark, folder, "click_records", stretches):
        with backlog_run(spark, f"{folder}/job") as job:
            job.for_each_batch(
                "runs",
                stream,
                lambda batch_df, _: batches.append(
                    collect_sorted_rows(batch_df, "record_offset")
                ),
            )
    assert [[offset for (offset,) in rows] for rows in batches] == expected


def test_stream_table_raises_for_missing_table(spark, folder):
    with pytest.raises(FileNotFoundError, match="click_records"):
        stream_table(spark, folder, "click_records")
