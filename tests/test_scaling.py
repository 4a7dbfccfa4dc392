"""Test the physical plan properties the jobs need to scale: pruning, partial aggregation and size-based joins."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from clickmill import storage
from clickmill.audits.lateness import find_late_clicks
from clickmill.operators.decode import decode_clicks
from clickmill.operators.joins import MembershipIndex, materialize_table
from clickmill.operators.offsets import deduplicate_by_offset
from clickmill.operators.windows import listed_counts, sliding_totals
from clickmill.plans import daily, reports
from clickmill.plans.inputs import read_clicks
from clickmill.session import STREAM_DEFAULTS
from clickmill.sources.tables import read_table
from clickmill.streaming.job import backlog_run
from clickmill.streaming.windows import register_temp_views
from tests.cluster import losing_shuffles, get_skew_join_keys
from tests.support import FileStreamSource, frame, record, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_sliding_totals_prune_columns_avoid_python_udfs_and_aggregate_before_single_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(sliding_totals(read_clicks(spark, small_data)))
    assert (
        "ReadSchema: struct<record_key:binary,record_value:binary,record_ts:timestamp>"
        in plan
    )
    assert "Python" not in plan
    assert plan.count("hashpartitioning") == 1
    assert plan.index("partial_count") < plan.index("hashpartitioning")


def test_trending_urls_pushes_down_time_filter(spark, small_data, plan_of):
    plan = plan_of(reports.trending_urls(spark, small_data))
    assert "GreaterThanOrEqual(event_time" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("is_small", [True, False])
def test_lookup_is_broadcast_only_when_measured_size_is_small(
    spark, small_data, plan_of, request, is_small
):
    if not is_small:
        request.getfixturevalue("nothing_is_small")
    lookup = materialize_table(read_table(spark, small_data, "url_lookup"))
    assert (
        "Broadcast" in plan_of(listed_counts(read_clicks(spark, small_data), lookup))
    ) == is_small


def test_materialized_table_size_includes_array_elements(spark):
    table = materialize_table(
        frame(spark, "numbers array<int>", [(list(range(1000)),), ([],), (None,)])
    )
    assert table.rows == 3 and 4000 < table.size_bytes < 4200


def test_clicks_are_aggregated_before_join_with_large_lookup(
    spark, small_data, plan_of, nothing_is_small
):
    lookup = materialize_table(read_table(spark, small_data, "url_lookup"))
    register_temp_views(read_clicks(spark, small_data), lookup)
    joined_views_df = spark.sql(
        "SELECT * FROM minute_counts JOIN url_lookup USING (url)"
    )
    for plan in map(
        plan_of,
        (listed_counts(read_clicks(spark, small_data), lookup), joined_views_df),
    ):
        assert (
            plan.index("click_records")
            < plan.index("partial_count")
            < plan.index("hashpartitioning")
        )


def test_late_clicks_are_decoded_once_and_shuffled_once(spark, small_data, plan_of):
    plan = plan_of(find_late_clicks(read_clicks(spark, small_data)))
    assert "record_value" not in plan
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert [
        "newest_before" in columns for columns in exchange_inputs if "url" in columns
    ] == [False, True]


def test_small_batch_pushes_hash_filter_into_large_index_scan(
    spark, nothing_is_small, plan_of
):
    index = MembershipIndex(spark.range(1000).selectExpr("concat('/', id) AS url"))
    unmatched_df = index.without_matches(
        frame(spark, "url_lookup", [("/7",), ("/new",)])
    )
    assert collect_sorted_rows(unmatched_df) == [("/new",)]
    assert "In(hash" in plan_of(unmatched_df)


def test_deduplication_does_not_shuffle_unique_rows(spark):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "if(id = 900, 7, id) AS line_id", "id DIV 250 AS read_by"
    )
    shuffled_df = deduplicate_by_offset(df, ["line_id"]).filter(
        spark_partition_id() != col("read_by")
    )
    assert {line_id for line_id, _ in shuffled_df.collect()} <= {7}


def test_skew_join_splits_hot_key_when_joining_table_to_its_large_aggregate(spark):
    def join_with_totals():
        table = materialize_table(
            spark.range(3000, numPartitions=3).selectExpr(
                "id", "if(id % 10 > 0, 0, id) AS page"
            )
        )
        return table.frame.join(
            table.summarised(table.frame.groupBy("page").count()).joinable, "page"
        )

    assert get_skew_join_keys(spark, join_with_totals) == {("page",)}


def test_daily_counts_are_unchanged_after_shuffle_output_loss(spark, tiny_data):
    expected = collect_sorted_rows(daily.daily_url_counts(spark, tiny_data))
    with losing_shuffles(spark) as injected_failures:
        actual = collect_sorted_rows(daily.daily_url_counts(spark, tiny_data))
    assert injected_failures
    assert actual == expected


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(spark)


def test_stream_config_applies_to_query_without_leaking_into_session(
    spark, folder, setting
):
    provider_conf = "spark.sql.streaming.stateStore.providerClass"
    duplicate_keys_conf = "spark.sql.variant.allowDuplicateKeys"
    setting(duplicate_keys_conf, "false")
    source = FileStreamSource(spark, folder)
    observed_providers = []
    source.add(record(0))
    with backlog_run(spark, folder) as job:
        clicks_df = decode_clicks(source.stream())
        job.for_each_batch(
            "look",
            clicks_df,
            lambda batch_df, _: observed_providers.append(
                batch_df.sparkSession.conf.get(provider_conf)
            ),
        )
    assert observed_providers == [STREAM_DEFAULTS[provider_conf]]
    assert (
        spark.conf.get(provider_conf, None),
        spark.conf.get(duplicate_keys_conf),
    ) == (None, "false")
