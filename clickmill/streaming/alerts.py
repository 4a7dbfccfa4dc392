"""Alerts on the click stream. Each alert is emitted once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmill.operators.joins import MaterializedTable
from clickmill.operators.sessions import INACTIVITY_GAP_SECONDS, detect_inactivity
from clickmill.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    Windows,
    minutes_with_prior_clicks,
)
from clickmill.sinks.tables import ParquetTable
from clickmill.streaming.job import StreamJob


@dataclass(frozen=True)
class SpikeRule:
    """A spike is a minute with at least `min_clicks` and at least `factor` times the mean of the prior `minutes`."""

    min_clicks: int = 10
    factor: int = 5
    minutes: int = 10


DEFAULT_SPIKE_RULE = SpikeRule()


def alert_on_spikes(
    job: StreamJob,
    clicks: DataFrame,
    rule: SpikeRule = DEFAULT_SPIKE_RULE,
    windows: Windows = DEFAULT_WINDOW_CONFIG,
) -> ParquetTable:
    """Emit an alert when a one-minute window closes with a URL's clicks far above its trailing average."""
    minute_counts_df = minutes_with_prior_clicks(clicks, rule.minutes, windows)
    is_spike = (col("clicks") >= rule.min_clicks) & (
        col("clicks") * rule.minutes >= col("prior_clicks") * rule.factor
    )
    return job.append("spikes", minute_counts_df.filter(is_spike))


def alert_on_silence(
    job: StreamJob,
    clicks: DataFrame,
    lookup: MaterializedTable,
    seconds: int = INACTIVITY_GAP_SECONDS,
    windows: Windows = DEFAULT_WINDOW_CONFIG,
) -> ParquetTable:
    """Emit an alert when a previously clicked URL in `lookup` is inactive for `seconds`."""
    return job.append(
        "silences", detect_inactivity(clicks, lookup, seconds, windows.disorder)
    )
