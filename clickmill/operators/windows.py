"""Windowed click aggregations, in batch or streaming mode.

Windows are epoch-aligned and end-exclusive; empty windows produce no rows. In streaming mode a window is
emitted once, when the latest click is `disorder` seconds (the watermark delay) past its end. Counts are
partially aggregated within each input split before the shuffle, so hot URLs do not cause skew.

Spark's watermark starts at the epoch and would drop every window that ends before it. Windows therefore
use a `clock` column shifted far into the future, and their bounds are shifted back afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    sequence,
    session_window,
    size,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window_time,
    xxhash64,
)

from clickmill.functions.periods import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    checked_epoch_micros,
    add_seconds,
)
from clickmill.functions.records import get_last_header
from clickmill.operators.joins import MaterializedTable
from clickmill.operators.lists import count_entries_per_url, prefilter_listed_clicks
from clickmill.operators.offsets import count_distinct_offsets

# With 2^14 registers, a HyperLogLog sketch has a standard error of 0.8% and takes at most 16 KiB.
SKETCH_BITS = 14

_CLOCK_SHIFT_SECONDS = 100_000 * 365 * DAY


@dataclass(frozen=True)
class Windows:
    """Window durations, slide interval and watermark delay (`disorder`), all in seconds."""

    count: int = 5
    total: int = 10
    total_slide: int = 5
    listed: int = 60
    disorder: int = 20


DEFAULT_WINDOW_CONFIG = Windows()


def url_counts(
    clicks: DataFrame, window_seconds: int, clock: str = "event_time", disorder: int = 0
) -> DataFrame:
    """Count `clicks` per URL in tumbling windows over the timestamp column named by `clock`."""
    grouped = with_shifted_clock(clicks, disorder, clock).groupBy(
        _window(window_seconds), "url"
    )
    return _with_window_bounds(grouped.agg(F.count("*").alias("clicks")))


def sliding_totals(
    clicks: DataFrame,
    config: Windows = DEFAULT_WINDOW_CONFIG,
    weight: Column | None = None,
) -> DataFrame:
    """Compute the click `total` per sliding event-time window. Each row counts as `weight` clicks, or one by default."""
    grouped = with_shifted_clock(clicks, config.disorder).groupBy(
        _window(config.total, config.total_slide)
    )
    return _with_window_bounds(
        grouped.agg((F.count("*") if weight is None else F.sum(weight)).alias("total"))
    )


def exact_sliding_totals(
    clicks: DataFrame, config: Windows = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Like `sliding_totals`, but batch only and deduplicated by partition and offset."""
    windowed = with_shifted_clock(clicks, 0).select(
        "partition_no", "record_offset", _window(config.total, config.total_slide)
    )
    return _with_window_bounds(count_distinct_offsets(windowed, ["window"], "total"))


def listed_counts(
    clicks: DataFrame,
    lookup: MaterializedTable,
    config: Windows = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Compute `url_count` per listed URL and window, counting each click once per matching lookup entry.

    `window_rowtime` is the window's last millisecond. The watermark is applied before filtering, so unlisted clicks
    also advance it. The lookup is joined after aggregation, so raw clicks are never shuffled by URL.
    """
    entry_counts = count_entries_per_url(lookup)
    grouped = prefilter_listed_clicks(
        with_shifted_clock(clicks, config.disorder), entry_counts
    ).groupBy(_window(config.listed), "url")
    counts = _with_window_bounds(grouped.agg(F.count("*").alias("clicks"))).join(
        entry_counts.joinable, "url"
    )
    rowtime = add_seconds("window_end", -0.001).alias("window_rowtime")
    return counts.select(
        "url",
        "window_start",
        "window_end",
        rowtime,
        expr("clicks * entries AS url_count"),
    )


def site_counts(
    clicks: DataFrame, config: Windows = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Count `clicks` per minute and source region, using 'unknown' if the `site` header is missing or unreadable."""
    site = coalesce(get_last_header(col("headers"), "site"), lit("unknown"))
    with_site = with_shifted_clock(
        clicks.select("event_time", site.alias("site")), config.disorder
    )
    return _with_window_bounds(
        with_site.groupBy(_window(MINUTE), "site").agg(F.count("*").alias("clicks"))
    )


def sliding_distinct_urls(
    clicks: DataFrame, config: Windows = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute the exact `total` and approximate `distinct_urls` per sliding window, using bounded state."""
    # Hash the URLs first: the sketch ignores empty strings, but '' is a valid URL.
    sketch = hll_sketch_agg(xxhash64("url"), SKETCH_BITS)
    grouped = with_shifted_clock(clicks, config.disorder).groupBy(
        _window(config.total, config.total_slide)
    )
    return _with_window_bounds(
        grouped.agg(
            F.count("*").alias("total"),
            hll_sketch_estimate(sketch).alias("distinct_urls"),
        )
    )


def sliding_listed_counts(
    clicks: DataFrame,
    lookup: MaterializedTable,
    config: Windows = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Count `clicks` per sliding window and listed URL. Unlisted URLs are counted in rows with a null `url`."""
    entry_counts = count_entries_per_url(lookup)

    def nullify_unlisted_urls(df: DataFrame) -> DataFrame:
        joined = df.join(entry_counts.joinable, "url", "left")
        return joined.withColumn(
            "url", when(col("entries").isNotNull(), col("url"))
        ).select(*df.columns)

    def count_clicks(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(_window(config.total, config.total_slide), "url")
        return _with_window_bounds(grouped.agg(F.count("*").alias("clicks")))

    watermarked = with_shifted_clock(clicks, config.disorder)
    return (
        count_clicks(nullify_unlisted_urls(watermarked))
        if entry_counts.is_small
        else nullify_unlisted_urls(count_clicks(watermarked))
    )


def minute_peaks(
    clicks: DataFrame, config: Windows = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute `clicks`, `active_slots` and the peak slot per URL and minute. Ties go to the earliest slot.

    Each slot is `config.count` seconds long. A minute's slot counters are stored in a single state row.
    """
    if MINUTE % config.count:
        raise ValueError(f"slots of {config.count} seconds do not fill a minute")
    slot = floor(pmod(unix_seconds("event_time"), lit(MINUTE)) / config.count)
    slot_counts = array(
        *(count_if(col("slot") == index) for index in range(MINUTE // config.count))
    )
    with_slot = with_shifted_clock(
        clicks.select("event_time", "url", slot.alias("slot")), config.disorder
    )
    minute_counts = _with_window_bounds(
        with_slot.groupBy(_window(MINUTE), "url").agg(slot_counts.alias("slots"))
    )
    peak_offset = (array_position("slots", array_max("slots")) - 1) * config.count
    return minute_counts.select(
        "window_start",
        "url",
        aggregate(
            "slots", lit(0).cast("bigint"), lambda total, count: total + count
        ).alias("clicks"),
        size(array_remove("slots", 0)).alias("active_slots"),
        array_max("slots").alias("peak_clicks"),
        timestamp_seconds(unix_seconds("window_start") + peak_offset).alias(
            "peak_start"
        ),
    )


def minutes_with_prior_clicks(
    clicks: DataFrame, lookback_minutes: int, config: Windows = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """For each URL and minute with `clicks`, also compute `prior_clicks` over the preceding `lookback_minutes`.

    Each minute's count contributes to its own sum and to those of the next `lookback_minutes`; each sum is
    finalized when its minute closes. Spark partitions time windows by URL and window, which would shuffle all the
    exploded rows, but partitions session windows by URL alone. Each sum is therefore a session window in the
    last microsecond of its minute, and rows are exploded after the shuffle.
    """
    counts = (
        with_shifted_clock(clicks, config.disorder)
        .groupBy(_window(MINUTE), "url")
        .count()
    )
    repartitioned = counts.select(
        "url", "count", window_time("window").alias("clock")
    ).repartition("url")
    exploded = repartitioned.withColumn(
        "ahead", explode(sequence(lit(0), lit(lookback_minutes).cast("bigint")))
    )
    target_time = timestamp_micros(
        unix_micros("clock") + col("ahead") * MINUTE * MICROS_PER_SECOND
    )
    # Restore the column metadata, which Spark uses to identify the watermark column.
    exploded = exploded.withColumn("clock", target_time).withMetadata(
        "clock", repartitioned.schema["clock"].metadata
    )
    current_clicks = F.sum(when(col("ahead") == 0, col("count")))
    grouped = exploded.groupBy(session_window("clock", "1 microsecond"), "url")
    sessions = grouped.agg(current_clicks.alias("clicks"), F.sum("count").alias("all"))
    rolling_sums = _with_window_bounds(
        sessions.withColumnRenamed("session_window", "window")
    )
    window_start = add_seconds("window_end", -MINUTE).alias("window_start")
    return rolling_sums.filter("clicks > 0").select(
        "url", window_start, "clicks", expr("`all` - clicks AS prior_clicks")
    )


def with_shifted_clock(
    events: DataFrame, disorder: float, timestamp_col: str = "event_time"
) -> DataFrame:
    """Add a `clock` column, `timestamp_col` shifted forward, with a watermark delay of `disorder` seconds."""
    shift_micros = _CLOCK_SHIFT_SECONDS * MICROS_PER_SECOND
    clock = timestamp_micros(
        checked_epoch_micros(timestamp_col, 1 - shift_micros, shift_micros)
        + shift_micros
    )
    return events.withColumn("clock", clock).withWatermark(
        "clock", f"{disorder} seconds"
    )


def window_bounds(window: Column) -> list[Column]:
    """Return the unshifted `window_start` and `window_end` of a window over the shifted clock."""
    return [
        add_seconds(window[bound], -_CLOCK_SHIFT_SECONDS).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]


def unshift_clock(clock: Column) -> Column:
    """Convert a shifted clock value back to the original timestamp."""
    return add_seconds(clock, -_CLOCK_SHIFT_SECONDS)


def _window(window_seconds: int, slide_seconds: int | None = None) -> Column:
    slide_seconds = slide_seconds or window_seconds
    return F.window(
        "clock",
        f"{window_seconds} seconds",
        f"{slide_seconds} seconds",
        f"{_CLOCK_SHIFT_SECONDS % slide_seconds} seconds",
    )


def _with_window_bounds(df: DataFrame) -> DataFrame:
    return df.select(
        *window_bounds(col("window")),
        *(name for name in df.columns if name != "window"),
    )
