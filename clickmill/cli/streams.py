"""CLI commands that start, stop and inspect streaming jobs."""

from __future__ import annotations

from argparse import Namespace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickmill.cli.options import (
    Subparsers,
    add_command,
    add_folder,
    add_lookup,
    add_stream_job,
    add_windows,
    job_from_options,
    rate_limit_from_options,
    topic_from_options,
    windows_from_options,
)
from clickmill.operators.decode import decode_clicks
from clickmill.session import build_session
from clickmill.sinks.versions import list_superseded_folders
from clickmill.sources.lookup import load_lookup
from clickmill.sources.pacing import estimate_record_capacity
from clickmill.sources.schemas import TABLE_SCHEMAS
from clickmill.sources.topics import CLICKS_TOPIC, RESULT_TOPICS, Topic
from clickmill.storage import list_names
from clickmill.streaming import alerts, dashboards, ingest, results, serving
from clickmill.streaming.job import StreamJob, request_stop
from clickmill.streaming.saved_points import (
    read_open_windows,
    create_savepoint,
    start_from,
)
from clickmill.streaming.windows import (
    WindowOptions,
    register_temp_views,
    print_rows,
    start_window_job,
)

# Jobs grouped by input: raw click topic records, decoded clicks, decoded clicks plus the URL lookup table,
# or result topic records.
_RECORD_JOBS = {
    "archive": ingest.archive_records,
    "deduplicate": ingest.store_records_once,
    "validate": ingest.validate_records,
    "grand-total": serving.keep_grand_total,
}
_CLICK_JOBS = {
    "url-totals": serving.keep_url_totals,
    "popularity": serving.keep_popularity,
    "frequent-urls": serving.keep_frequent_urls,
    "sites": dashboards.track_sites,
    "peaks": dashboards.track_peaks,
    "variety": dashboards.track_url_variety,
    "leaders": dashboards.track_leaders,
    "spikes": alerts.alert_on_spikes,
}
_LOOKUP_JOBS = {
    "clicks": ingest.pass_listed_clicks,
    "shares": dashboards.track_shares,
    "silences": alerts.alert_on_silence,
}
_RESULT_JOBS = {
    "tail": results.tail_results,
    "tables": results.load_results,
    "latest-counts": serving.keep_latest_counts,
}


def windows(options: Namespace) -> None:
    """Run the window job: publish per-URL counts and sliding totals, and print per-minute counts of listed URLs."""
    window_options = WindowOptions(
        windows=windows_from_options(options),
        wall_clock=not options.recorded_clock,
        fail_on_bad=options.fail_on_bad,
        colon_names=options.colon_names,
        read_once=options.read_once,
    )
    with job_from_options(options) as job:
        counts_topic, totals_topic = (
            topic_from_options(job.spark, options, name) for name in RESULT_TOPICS
        )
        if options.start_from:
            start_from(job.spark, options.start_from, job.folder)
        records_per_window = options.max_records or estimate_record_capacity(
            job.spark, window_options.windows.count
        )
        rate_limited_df = topic_from_options(job.spark, options, CLICKS_TOPIC).stream(
            records_per_window
        )
        start_window_job(
            job,
            _read_click_stream(job, options),
            options.lookup,
            counts_topic,
            totals_topic,
            window_options,
            rate_limited_df,
        )
        job.wait()
    if options.save_to:
        create_savepoint(job, options.save_to)


def sql(options: Namespace) -> None:
    """Run a SQL statement on the `clicks` and `url_lookup` views, printing its rows and storing them as `answer`."""
    with job_from_options(options) as job:
        register_temp_views(
            decode_clicks(_read_click_stream(job, options)),
            load_lookup(job.spark, options.lookup),
        )
        print_rows(job, "answer", job.spark.sql(options.statement))
        job.wait()


def stream(options: Namespace) -> None:
    """Run additional streaming jobs on the click topic. Each writes its table to the job folder."""
    with job_from_options(options) as job:
        records = _read_click_stream(job, options)
        for name in dict.fromkeys(options.jobs):
            if name in _RECORD_JOBS:
                _RECORD_JOBS[name](job, records)
            else:
                _CLICK_JOBS[name](job, decode_clicks(records))
        job.wait()


def listed(options: Namespace) -> None:
    """Run jobs that monitor clicks on the URLs in the lookup table. Each writes its table to the job folder."""
    with job_from_options(options) as job:
        clicks = decode_clicks(_read_click_stream(job, options))
        lookup = load_lookup(job.spark, options.lookup)
        for name in dict.fromkeys(options.jobs):
            _LOOKUP_JOBS[name](job, clicks, lookup)
        job.wait()


def consume(options: Namespace) -> None:
    """Consume both result topics: print every payload, load typed tables, or serve the latest counts."""
    with job_from_options(options) as job:
        topics = _get_result_topics(job, options)
        records = reduce(
            DataFrame.union,
            (
                topic.stream(rate_limit_from_options(job.spark, options))
                for topic in topics
            ),
        )
        for name in dict.fromkeys(options.jobs):
            if name == "tail" and options.commits:
                store = results.CommitStore(job.spark, options.commits)
                existing_df = reduce(
                    DataFrame.union, (topic.read() for topic in topics)
                )
                existing_df = (
                    existing_df.limit(0) if options.from_start else existing_df
                )
                results.tail_results_as_group(
                    job,
                    records,
                    store.read(),
                    options.group,
                    present=existing_df,
                    store=store,
                )
            else:
                _RESULT_JOBS[name](job, records)
        job.wait()


def forward(options: Namespace) -> None:
    """Watch a folder of application stdout lines and forward their clicks to the click topic."""
    with job_from_options(options) as job:
        lines = job.spark.readStream.schema(TABLE_SCHEMAS["stdout_lines"]).parquet(
            options.lines
        )
        ingest.forward_stdout_clicks(
            job, lines, topic_from_options(job.spark, options, CLICKS_TOPIC)
        )
        job.wait()


def stop(options: Namespace) -> None:
    """Ask a running job to stop at its next checkpoint. It resumes when restarted with the same folder."""
    request_stop(build_session(), options.folder)


def status(options: Namespace) -> None:
    """Summarize a window job's open windows per output, as of its last checkpoint."""
    windows_by_output = read_open_windows(build_session(), options.folder).groupBy(
        "output_name"
    )
    summary = windows_by_output.agg(
        count("*").alias("open_windows"),
        F.sum("n").alias("clicks"),
        F.min("window_end").alias("next_to_close"),
    )
    summary.orderBy("output_name").show(truncate=False)


def leftovers(options: Namespace) -> None:
    """List the superseded folders that earlier runs left in a job's serving tables. They are safe to delete."""
    spark = build_session()
    for name in list_names(spark, options.folder):
        for path in list_superseded_folders(spark, f"{options.folder}/{name}"):
            print(path)


def add_commands(subparsers: Subparsers) -> None:
    parser = add_command(subparsers, windows, add_stream_job, add_lookup, add_windows)
    parser.add_argument(
        "--recorded-clock",
        action="store_true",
        help="count urls by `received_at`, not the live clock",
    )
    parser.add_argument(
        "--fail-on-bad", action="store_true", help="fail at a record that is no click"
    )
    parser.add_argument(
        "--colon-names",
        action="store_true",
        help="write results with a colon before each member name",
    )
    parser.add_argument(
        "--read-once",
        action="store_true",
        help="for a backlog: feed the outputs from stored clicks",
    )
    parser.add_argument(
        "--save-to",
        metavar="PLACE",
        help="once stopped, keep the job's saved point in this new folder",
    )
    parser.add_argument(
        "--start-from",
        metavar="PLACE",
        help="start a job with a new folder from that saved point",
    )

    add_command(subparsers, sql, add_stream_job, add_lookup).add_argument("statement")
    add_command(subparsers, stream, add_stream_job).add_argument(
        "jobs", nargs="+", choices=_RECORD_JOBS | _CLICK_JOBS
    )
    add_command(subparsers, listed, add_stream_job, add_lookup).add_argument(
        "jobs", nargs="+", choices=_LOOKUP_JOBS
    )

    parser = add_command(subparsers, consume, add_stream_job)
    parser.add_argument("jobs", nargs="+", choices=_RESULT_JOBS)
    parser.add_argument(
        "--from-start",
        action="store_true",
        help="on Kafka or in a group, do not start at the end",
    )
    parser.add_argument(
        "--commits",
        help="tail as a member of a group, whose commits are kept in this folder",
    )
    parser.add_argument(
        "--group", default=results.RESULT_GROUP, help="default: %(default)s"
    )

    add_command(subparsers, forward, add_stream_job).add_argument(
        "lines", help="Parquet in the form of stdout_lines"
    )
    add_command(subparsers, stop, add_folder)
    add_command(subparsers, status, add_folder)
    add_command(subparsers, leftovers, add_folder)


def _read_click_stream(job: StreamJob, options: Namespace) -> DataFrame:
    return topic_from_options(job.spark, options, CLICKS_TOPIC).stream(
        rate_limit_from_options(job.spark, options)
    )


def _get_result_topics(job: StreamJob, options: Namespace) -> list[Topic]:
    starting_offsets = "earliest" if options.from_start or options.commits else "latest"
    topic_names = [",".join(RESULT_TOPICS)] if options.brokers else RESULT_TOPICS
    return [
        topic_from_options(job.spark, options, name, starting_offsets)
        for name in topic_names
    ]
