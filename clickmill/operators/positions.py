"""Committed offsets of consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed `next_offset` per consumer group, topic and partition.

    The latest commit wins even if its offset is lower than an earlier one, which is how a group rewinds.
    Ties on commit time are broken by the highest offset.
    """
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("consumer_group", "topic", "partition_no").agg(
        latest_offset.alias("next_offset")
    )
