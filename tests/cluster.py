"""Simulate large-cluster conditions in a local session: skewed join keys and lost shuffle output."""

import io
import re
import threading
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame

from clickmill.operators.joins import BROADCAST_LIMIT_KEY

# Disable broadcast joins and lower the AQE skew thresholds to a few kilobytes.
_SKEW_JOIN_CONF = {
    BROADCAST_LIMIT_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_skew_join_keys(spark, build_df):
    """Execute the DataFrame from `build_df` and return the keys of the joins whose skewed partitions AQE split."""
    plan_buffer = io.StringIO()
    original_checkpoint = DataFrame.checkpoint
    original_conf = {name: spark.conf.get(name, None) for name in _SKEW_JOIN_CONF}

    def checkpoint_and_explain(df):
        checkpointed_df = original_checkpoint(df)
        with redirect_stdout(plan_buffer):
            df.explain()
        return checkpointed_df

    try:
        for name, value in _SKEW_JOIN_CONF.items():
            spark.conf.set(name, value)
        with patch.object(DataFrame, "checkpoint", checkpoint_and_explain):
            build_df().checkpoint()
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)
    skew_join_keys = re.findall(r"Join\(skew=true\) \[(.*?)\]", plan_buffer.getvalue())
    return {tuple(re.findall(r"(\w+)#", keys)) for keys in skew_join_keys}


@contextmanager
def losing_shuffles(spark, every_seconds=0.05):
    """Periodically drop all shuffle output, as if every executor were lost. Yields the ids of the affected jobs.

    Each job is affected at most once, because Spark aborts a stage after four consecutive failures.
    """
    scheduler = spark._jsc.sc().dagScheduler()
    status_tracker = spark.sparkContext.statusTracker()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    affected_job_ids = set()
    stop_event = threading.Event()

    def drop_shuffle_output():
        while not stop_event.wait(every_seconds):
            if (
                active_job_ids := set(status_tracker.getActiveJobsIds())
            ) and not active_job_ids & affected_job_ids:
                scheduler.workerRemoved("only worker", host, "lost for the test")
                affected_job_ids.update(active_job_ids)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()
