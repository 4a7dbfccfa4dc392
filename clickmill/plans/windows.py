"""Plans that run the window job: end to end, per output, across a restart, and in batch mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from clickmill.audits.lateness import find_total_mismatches
from clickmill.batch.backfill import backfill_windows
from clickmill.batch.loads import publish_clicks
from clickmill.functions.periods import add_seconds
from clickmill.operators.decode import decode_clicks
from clickmill.operators.offsets import count_distinct_offsets
from clickmill.operators.results import decode_results
from clickmill.operators.windows import DEFAULT_WINDOW_CONFIG
from clickmill.plans.inputs import (
    export_lookup_csv,
    replay_click_records,
    read_clicks,
    read_click_stream,
)
from clickmill.plans.sql_views import CLICKS_CTE, HISTORY_CTE
from clickmill.sources.lookup import load_lookup
from clickmill.sources.pacing import estimate_record_capacity
from clickmill.sources.segments import stream_segments, write_segments
from clickmill.sources.tables import read_table, stream_table
from clickmill.sources.topics import (
    CLICKS_TOPIC,
    COUNTS_TOPIC,
    TOTAL_TOPIC,
    FolderTopic,
)
from clickmill.storage import new_work_folder
from clickmill.streaming.job import StreamJob, backlog_run
from clickmill.streaming.results import tail_results
from clickmill.streaming.saved_points import (
    get_closed_window_cutoffs,
    read_open_windows,
    create_savepoint,
    start_from,
)
from clickmill.streaming.windows import (
    PRINTED_OUTPUT,
    WindowOptions,
    accept_clicks,
    process_backlog,
    register_temp_views,
    print_listed_minutes,
    publish_sliding_totals,
    publish_url_counts,
    publish_wall_clock_counts,
    start_window_job,
)

_RECORD_AS_TEXT = "CAST(record_key AS STRING)", "CAST(record_value AS STRING)"

# Minimum number of micro-batches for a backlog (unless they would be tiny), and the size limit for its segment files.
_LEAST_STEPS, _LEAST_STEP_RECORDS = 5, 100
_SEGMENT_RECORDS = 1_000_000

CLICK_WINDOWS_JOB_SQL = f"""WITH {CLICKS_CTE}
SELECT 'counts' AS output_name, url, time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
       window_start + INTERVAL 5 SECOND AS window_end, count(*) AS n
FROM clicks WHERE window_end <= (SELECT max(received_at) FROM clicks) GROUP BY ALL
UNION ALL
SELECT 'total', NULL, window_start, window_end, count(*) FROM closed_slides GROUP BY ALL
UNION ALL
SELECT 'stdout', url, window_start, window_end, count(*)
FROM closed_minutes JOIN url_lookup USING (url) WHERE url <> '' GROUP BY ALL"""


def click_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming job until it catches up; return one row per output, URL and closed window."""
    folder = new_work_folder(spark, "window_job")
    counts = _make_topic(spark, folder, COUNTS_TOPIC)
    totals = _make_topic(spark, folder, TOTAL_TOPIC)
    with StreamJob(spark, folder) as job:
        records = stream_table(spark, data_dir, "click_records")
        minute_counts = start_window_job(
            job, records, export_lookup_csv(spark, data_dir, folder), counts, totals
        )
        job.drain()
    return _union_job_outputs(counts.read(), totals.read(), minute_counts.read())


CLICK_WINDOWS_RESTART_SQL = f"""WITH {CLICKS_CTE},
midpoint_doubled AS (SELECT epoch_us(min(received_at)) + epoch_us(max(received_at)) FROM records),
first_run AS (FROM clicks WHERE 2 * epoch_us(received_at) < (FROM midpoint_doubled)),
closings AS (
    SELECT 'counts' AS output_name, (SELECT max(received_at) FROM first_run) AS first_close,
           (SELECT max(received_at) FROM clicks) AS last_close
    UNION ALL
    SELECT unnest(['total', 'stdout']), (SELECT max(record_ts) - INTERVAL 20 SECOND FROM first_run),
           (FROM watermark)),
placed AS (
    SELECT 'counts' AS output_name, url, time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
           window_start + INTERVAL 5 SECOND AS window_end, received_at
    FROM clicks
    UNION ALL
    SELECT 'total', NULL, window_start, window_end, received_at FROM slides
    UNION ALL
    SELECT 'stdout', url, date_trunc('minute', record_ts) AS minute, minute + INTERVAL 1 MINUTE, received_at
    FROM clicks JOIN url_lookup USING (url) WHERE url <> '')
SELECT output_name, url, window_start, window_end, count(*) AS n,
       CASE WHEN window_end <= first_close THEN 1 ELSE 2 END AS run_no
FROM placed JOIN closings USING (output_name)
WHERE window_end <= last_close AND (run_no = 2 OR 2 * epoch_us(received_at) < (FROM midpoint_doubled))
GROUP BY ALL"""


def click_windows_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the full job halfway through the input and resume it; `run_no` is the run that emitted each window."""
    folder = new_work_folder(spark, "window_job_restart")
    streams = dict(enumerate(replay_click_records(spark, data_dir, 2), start=1))
    return _run_job_on_streams(
        spark, folder, export_lookup_csv(spark, data_dir, folder), streams
    )


SAVED_POINT_ROLLBACK_SQL = f"""WITH {CLICKS_CTE},
span AS (SELECT epoch_us(min(received_at)) AS low, epoch_us(max(received_at)) AS high FROM records),
thirds AS (
    SELECT url, record_ts, received_at,
           1 + (3 * epoch_us(received_at) >= (SELECT 2 * low + high FROM span))::INT
             + (3 * epoch_us(received_at) >= (SELECT low + 2 * high FROM span))::INT AS third
    FROM clicks),
runs AS (
    SELECT run_no, max(received_at) AS received, max(record_ts) - INTERVAL 20 SECOND AS stamped
    FROM (SELECT *, unnest(range(third, 4))::INT AS run_no FROM thirds) GROUP BY run_no),
placed AS (
    SELECT 'counts' AS output_name, url, time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
           window_start + INTERVAL 5 SECOND AS window_end, third
    FROM thirds
    UNION ALL
    SELECT 'total', NULL, time_bucket(INTERVAL 5 SECOND, record_ts) - to_seconds(back) AS since,
           since + INTERVAL 10 SECOND, third
    FROM (SELECT *, unnest([0, 5]) AS back FROM thirds)
    UNION ALL
    SELECT 'stdout', url, date_trunc('minute', record_ts) AS minute, minute + INTERVAL 1 MINUTE, third
    FROM thirds JOIN url_lookup USING (url) WHERE url <> '')
SELECT own.run_no, output_name, url, window_start, window_end, count(*) AS n
FROM placed JOIN runs own ON third <= own.run_no LEFT JOIN runs saved ON saved.run_no = 1 AND own.run_no > 1
WHERE window_end <= if(output_name = 'counts', own.received, own.stamped)
  AND coalesce(window_end > if(output_name = 'counts', saved.received, saved.stamped), true)
GROUP BY ALL"""


def saved_point_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take savepoints after one third and two thirds of the input, then roll back to the first and resume."""
    folder = new_work_folder(spark, "rollback")
    lookup = export_lookup_csv(spark, data_dir, folder)
    *partial_streams, full_stream = replay_click_records(spark, data_dir, 3)
    original = _run_job_on_streams(
        spark,
        f"{folder}/job",
        lookup,
        dict(enumerate(partial_streams, start=1)),
        f"{folder}/saved",
    )
    start_from(spark, f"{folder}/saved/after_run_1", f"{folder}/rolled_back")
    rolled_back = _run_job_on_streams(
        spark, f"{folder}/rolled_back", lookup, {3: full_stream}
    )
    return original.union(rolled_back).select(
        "run_no", *original.drop("run_no").columns
    )


OPEN_WINDOW_REPORT_SQL = f"""WITH {CLICKS_CTE}
SELECT 'counts' AS output_name, url, time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
       window_start + INTERVAL 5 SECOND AS window_end, count(*) AS n
FROM clicks WHERE window_end > (SELECT max(received_at) FROM clicks) GROUP BY ALL
UNION ALL
SELECT 'total', NULL, window_start, window_end, count(*) FROM slides WHERE window_end > (FROM watermark) GROUP BY ALL
UNION ALL
SELECT 'stdout', url, date_trunc('minute', record_ts) AS minute, minute + INTERVAL 1 MINUTE AS until, count(*)
FROM clicks JOIN url_lookup USING (url) WHERE url <> '' AND until > (FROM watermark) GROUP BY ALL"""


def open_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job to the end of the input; return the windows still open in its checkpointed state."""
    with backlog_run(spark, new_work_folder(spark, "open_windows")) as job:
        counts = _make_topic(spark, job.folder, COUNTS_TOPIC)
        totals = _make_topic(spark, job.folder, TOTAL_TOPIC)
        records = stream_table(spark, data_dir, "click_records")
        start_window_job(
            job,
            records,
            lookup := export_lookup_csv(spark, data_dir, job.folder),
            counts,
            totals,
        )
    return read_open_windows(spark, job.folder, load_lookup(spark, lookup))


URL_COUNTS_TO_TOPIC_SQL = f"""WITH {CLICKS_CTE}
SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
       window_start + INTERVAL 5 SECOND AS window_end, url AS record_key,
       json_object('key', url, 'count', count(*))::VARCHAR AS record_value
FROM clicks WHERE window_end <= (SELECT max(received_at) FROM clicks) GROUP BY window_start, url"""


def url_counts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish click counts per URL in 5-second ingestion-time windows; return the records as strings."""
    with backlog_run(spark, new_work_folder(spark, "url_counts")) as job:
        topic = _make_topic(spark, job.folder, COUNTS_TOPIC)
        publish_url_counts(
            job,
            accept_clicks(job, stream_table(spark, data_dir, "click_records")),
            topic,
        )
    return _with_window_bounds(topic.read()).selectExpr(
        "window_start", "window_end", *_RECORD_AS_TEXT
    )


def url_counts_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish click counts per URL in 5-second processing-time windows; return each URL's click and window totals."""
    with backlog_run(spark, new_work_folder(spark, "wall_clock_counts")) as job:
        topic = _make_topic(spark, job.folder, COUNTS_TOPIC)
        records_per_window = estimate_record_capacity(
            spark, DEFAULT_WINDOW_CONFIG.count
        )
        records = stream_table(
            spark, data_dir, "click_records", max_records=records_per_window
        )
        publish_wall_clock_counts(job, decode_clicks(records), topic)
    return (
        decode_results(topic.read())
        .groupBy("url")
        .agg(F.sum("n").alias("clicks"), count("*").alias("windows"))
    )


def click_backlog_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic backlog in rate-limited micro-batches, publishing live counts; return per-batch progress."""
    folder = new_work_folder(spark, "catch_up")
    records = read_table(spark, data_dir, "click_records")
    backlog_size = count_distinct_offsets(records, []).first()["records"] or 0
    batch_size = min(
        estimate_record_capacity(spark, DEFAULT_WINDOW_CONFIG.count),
        max(backlog_size // _LEAST_STEPS, _LEAST_STEP_RECORDS),
    )
    segments_per_batch = batch_size // _SEGMENT_RECORDS + 1
    write_segments(records, f"{folder}/backlog", batch_size // segments_per_batch)
    with backlog_run(spark, folder) as job:
        backlog = stream_segments(spark, f"{folder}/backlog", segments_per_batch)
        progress = process_backlog(
            job, backlog, _make_topic(spark, folder, COUNTS_TOPIC)
        )
    latest_first = Window.partitionBy("partition_no").orderBy(desc("step_no"))
    return progress.read().withColumn(
        "unread", F.sum("records").over(latest_first) - col("records")
    )


PUBLISH_COUNT_CONSUME_SQL = f"""WITH {HISTORY_CTE},
published AS (FROM past_clicks WHERE click_time >= 0),
watermark AS (SELECT max(event_time) - INTERVAL 20 SECOND FROM published),
slides AS (
    SELECT time_bucket(INTERVAL 5 SECOND, event_time) + to_seconds(unnest([5, 10])) AS window_end FROM published)
SELECT 'counts' AS output_name, url, NULL::TIMESTAMP AS window_start, count(*) AS n FROM published GROUP BY url
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM slides WHERE window_end <= (FROM watermark) GROUP BY window_end
UNION ALL
SELECT 'stdout', url, date_trunc('minute', event_time) AS minute, count(*)
FROM published JOIN url_lookup USING (url)
WHERE url <> '' AND minute + INTERVAL 1 MINUTE <= (FROM watermark) GROUP BY ALL"""


def publish_count_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the click history, run the window job on that topic, and return the consumer and console output."""
    folder = new_work_folder(spark, "end_to_end")
    clicks, counts, totals = (
        _make_topic(spark, folder, name)
        for name in (CLICKS_TOPIC, COUNTS_TOPIC, TOTAL_TOPIC)
    )
    publish_clicks(
        read_table(spark, data_dir, "click_history"), clicks, f"{folder}/publisher"
    )
    with backlog_run(spark, f"{folder}/windows") as job:
        lookup = export_lookup_csv(spark, data_dir, folder)
        rate_limited_stream = clicks.stream(
            estimate_record_capacity(spark, DEFAULT_WINDOW_CONFIG.count)
        )
        minute_counts = start_window_job(
            job,
            clicks.stream(),
            lookup,
            counts,
            totals,
            WindowOptions(wall_clock=True),
            rate_limited_stream,
        )
    with backlog_run(spark, f"{folder}/consumer") as job:
        payloads = tail_results(job, counts.stream().union(totals.stream()))

    consumed = decode_results(
        payloads.read().select(
            "topic", col("payload").cast("binary").alias("record_value")
        )
    )
    url_totals = (
        consumed.filter(col("topic") == COUNTS_TOPIC)
        .groupBy("topic", "url")
        .agg(F.sum("n").alias("n"))
    )
    results = url_totals.union(
        consumed.filter(col("topic") == TOTAL_TOPIC).select(*url_totals.columns)
    )
    console_output = _output(
        minute_counts.read(), lit(PRINTED_OUTPUT), "url_count"
    ).drop("window_end")
    return console_output.unionByName(
        results.withColumnRenamed("topic", "output_name"), allowMissingColumns=True
    )


def sliding_total_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish click totals over 10-second windows sliding every 5 seconds; return the records as strings."""
    with backlog_run(spark, new_work_folder(spark, "sliding_totals")) as job:
        topic = _make_topic(spark, job.folder, TOTAL_TOPIC)
        publish_sliding_totals(
            job,
            accept_clicks(job, stream_table(spark, data_dir, "click_records")),
            topic,
        )
    totals = decode_results(_with_window_bounds(topic.read()))
    return totals.selectExpr(
        "window_start", "window_end", "n AS total", *_RECORD_AS_TEXT
    )


SLIDING_TOTAL_LATE_DROP_SQL = f"""WITH {CLICKS_CTE},
span AS (SELECT epoch_us(min(received_at)) AS low, epoch_us(max(received_at)) - low AS width FROM records),
delivered AS (
    SELECT *, coalesce(least(4 * (epoch_us(received_at) - (SELECT low FROM span))
                             // (SELECT nullif(width, 0) FROM span), 3), 3) AS delivery
    FROM slides),
closings AS (
    SELECT delivery, max(max(record_ts)) OVER (ORDER BY delivery ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
                     - INTERVAL 20 SECOND AS closed_before
    FROM delivered GROUP BY delivery)
SELECT window_start, window_end, count(*) AS total
FROM delivered JOIN closings USING (delivery)
WHERE window_end <= (FROM watermark) AND coalesce(window_end > closed_before, true) GROUP BY ALL"""


def sliding_total_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding totals from input replayed in four batches, so the watermark drops late clicks."""
    folder = new_work_folder(spark, "late_totals")
    topic = _make_topic(spark, folder, TOTAL_TOPIC)
    for records in replay_click_records(spark, data_dir, 4):
        with backlog_run(spark, folder) as job:
            publish_sliding_totals(job, decode_clicks(records), topic)
    return decode_results(_with_window_bounds(topic.read())).selectExpr(
        "window_start", "window_end", "n AS total"
    )


SLIDING_TOTAL_CORRECTIONS_SQL = f"""WITH {CLICKS_CTE},
streamed AS ({SLIDING_TOTAL_LATE_DROP_SQL}),
counted AS (
    SELECT window_start, window_end, count(DISTINCT (partition_no, record_offset)) AS exact
    FROM slides WHERE window_end <= (SELECT max(window_end) FROM streamed) GROUP BY ALL)
SELECT window_start, window_end, coalesce(total, 0) AS published, exact
FROM counted LEFT JOIN streamed USING (window_start, window_end) WHERE published <> exact"""


def sliding_total_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed totals that are wrong due to late or redelivered clicks, with their exact values."""
    return find_total_mismatches(
        sliding_total_late_drop(spark, data_dir), read_clicks(spark, data_dir)
    )


LISTED_URL_MINUTE_COUNTS_SQL = f"""WITH {CLICKS_CTE}
SELECT url, window_start, window_end, window_end - INTERVAL 1 MILLISECOND AS window_rowtime,
       count(*) AS url_count
FROM closed_minutes JOIN url_lookup USING (url) WHERE url <> '' GROUP BY ALL"""


def listed_url_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the click stream to the URL lookup table, then print and return each listed URL's clicks per minute."""
    with backlog_run(spark, new_work_folder(spark, "listed_minutes")) as job:
        clicks = accept_clicks(job, stream_table(spark, data_dir, "click_records"))
        minute_counts = print_listed_minutes(
            job,
            clicks,
            load_lookup(spark, export_lookup_csv(spark, data_dir, job.folder)),
        )
    return minute_counts.read()


LISTED_MINUTES_FROM_VIEWS_SQL = LISTED_URL_MINUTE_COUNTS_SQL


def listed_minutes_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listed URL's clicks per minute with Spark SQL over temp views of the stream and lookup table."""
    with backlog_run(spark, new_work_folder(spark, "minutes_from_views")) as job:
        register_temp_views(
            read_click_stream(spark, data_dir),
            load_lookup(spark, export_lookup_csv(spark, data_dir, job.folder)),
        )
        minute_counts = spark.sql(
            """SELECT url, window_start, window_end, window_end - INTERVAL 1 MILLISECOND AS window_rowtime,
                      clicks * entries AS url_count
               FROM minute_counts JOIN (SELECT url, count(*) AS entries FROM url_lookup GROUP BY url) USING (url)"""
        )
        table = job.append("answer", minute_counts)
    return table.read()


CLICK_WINDOWS_BACKFILL_SQL = f"""WITH {HISTORY_CTE}
SELECT 'counts' AS output_name, url, time_bucket(INTERVAL 5 SECOND, event_time) AS window_start,
       window_start + INTERVAL 5 SECOND AS window_end, count(*) AS n
FROM past_clicks GROUP BY ALL
UNION ALL
SELECT 'total', NULL, time_bucket(INTERVAL 5 SECOND, event_time) - to_seconds(back) AS window_start,
       window_start + INTERVAL 10 SECOND, count(*)
FROM (SELECT event_time, unnest([0, 5]) AS back FROM past_clicks) GROUP BY ALL
UNION ALL
SELECT 'stdout', url, date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE, count(*)
FROM past_clicks JOIN url_lookup USING (url) WHERE url <> '' GROUP BY ALL"""


def click_windows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all three outputs from the stored history, up to and including the last window."""
    folder = new_work_folder(spark, "backfill")
    lookup = load_lookup(spark, export_lookup_csv(spark, data_dir, folder))
    tables = backfill_windows(
        read_table(spark, data_dir, "click_history"), lookup, folder
    )
    return (
        _output(tables.counts.read(), lit(COUNTS_TOPIC), "clicks")
        .union(
            _output(
                tables.totals.read().withColumn("url", lit(None)),
                lit(TOTAL_TOPIC),
                "total",
            )
        )
        .union(_output(tables.listed_minutes.read(), lit(PRINTED_OUTPUT), "url_count"))
    )


def _make_topic(spark: SparkSession, folder: str, name: str) -> FolderTopic:
    return FolderTopic(spark, name, f"{folder}/{name}")


def _with_window_bounds(records: DataFrame) -> DataFrame:
    """Derive `window_start` and `window_end` from the record timestamp, which is the end of its window."""
    window_start = when(
        col("topic") == COUNTS_TOPIC,
        add_seconds("record_ts", -DEFAULT_WINDOW_CONFIG.count),
    ).otherwise(add_seconds("record_ts", -DEFAULT_WINDOW_CONFIG.total))
    return records.withColumns(
        {"window_start": window_start, "window_end": col("record_ts")}
    )


def _run_job_on_streams(
    spark: SparkSession,
    folder: str,
    lookup: str,
    streams: dict[int, DataFrame],
    saved_points: str | None = None,
) -> DataFrame:
    """Run the full job on each numbered stream in order; return its windows with the `run_no` that closed them."""
    counts = _make_topic(spark, folder, COUNTS_TOPIC)
    totals = _make_topic(spark, folder, TOTAL_TOPIC)
    run_no_cases = []
    for run_no, records in streams.items():
        with backlog_run(spark, folder) as job:
            minute_counts = start_window_job(job, records, lookup, counts, totals)
        if saved_points:
            create_savepoint(job, f"{saved_points}/after_run_{run_no}")
        for name, cutoff in get_closed_window_cutoffs(job).items():
            run_no_cases.append(
                when(
                    (col("output_name") == name) & (col("window_end") <= cutoff), run_no
                )
            )
    return _union_job_outputs(
        counts.read(), totals.read(), minute_counts.read()
    ).withColumn("run_no", coalesce(*run_no_cases))


def _union_job_outputs(
    counts: DataFrame, totals: DataFrame, minute_counts: DataFrame
) -> DataFrame:
    published = decode_results(_with_window_bounds(counts.union(totals)))
    return _output(published, col("topic"), "n").union(
        _output(minute_counts, lit(PRINTED_OUTPUT), "url_count")
    )


def _output(windows: DataFrame, name: Column, count_col: str) -> DataFrame:
    return windows.select(
        name.alias("output_name"),
        "url",
        "window_start",
        "window_end",
        col(count_col).alias("n"),
    )
