"""Tests that lookup joins agree across join strategies and distribute hot keys across tasks."""

from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from ledgerflow.operators import joins
from ledgerflow.queries import get_query_catalog
from ledgerflow.session import broadcast_limit, configured
from ledgerflow.workspace import materialize
from tests.comparing import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.rows import get_executed_plan, values

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def facts(spark):
    return materialize(spark.range(1000).selectExpr("id AS key", "-id AS fact"))


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths: disable broadcasts and treat any frequent key as hot."""
    with configured(spark, NO_AUTO_BROADCAST_CONF), mock.patch.object(
        joins, "MIN_HOT_ROWS", 1
    ):
        yield


def test_broadcasts_only_tables_known_to_be_small(spark, facts):
    df = spark.range(10).toDF("key")
    assert "BroadcastHashJoin" in get_executed_plan(joins.lookup_join(df, facts, "key"))
    assert not joins.is_broadcastable(df)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not joins.is_broadcastable(facts)


@pytest.mark.parametrize(
    "hot_key", [7, 5000, None], ids=["matched", "unmatched", "null"]
)
def test_duplicate_rows_are_distributed_across_partitions(spark, facts, hot_key):
    skewed_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 2000)
    df = spark.range(40_000, numPartitions=64).select(skewed_key.alias("key"))
    with configured(spark, NO_AUTO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined_df = joins.lookup_join(df, facts, "key", "left")
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert max(partition_sizes) < 10_000
        assert_same_rows(joined_df, df.join(facts, "key", "left").collect())


def test_skewed_join_supports_map_columns(spark, facts, as_if_huge):
    df = spark.range(100).selectExpr(
        "7L AS key", "struct(map('turn', id) AS tags) AS details"
    )
    joined_df = joins.lookup_join(df, facts, "key").select("details.tags.turn", "fact")
    assert_same_rows(joined_df, [(n, -7) for n in range(100)])


def test_broadcast_check_uses_uncompressed_string_size(spark):
    names_df = materialize(
        spark.range(500).selectExpr("id || repeat('9', 4000) AS name")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert joins.is_small_input(names_df) and not joins.is_broadcastable(names_df)


@pytest.mark.parametrize("sizes", [(6_000, 3), (3, 6_000)])
def test_many_to_many_join_handles_skew_on_either_side(spark, sizes):
    left_df, right_df = (
        spark.range(n).selectExpr("id div 10000 AS key", f"id AS of_{n}") for n in sizes
    )
    with configured(spark, NO_AUTO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined_df = joins.many_to_many_join(left_df, right_df, ["key"])
        assert (
            max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
            < 6_000
        )
        assert joined_df.count() == joined_df.distinct().count() == 18_000


@pytest.mark.parametrize("most_words", [250, joins.MAX_FILTER_WORDS])
def test_bloom_filter_keeps_all_matches_without_shuffling_unmatched_rows(
    spark, facts, most_words
):
    stored_df = spark.range(-50_000, 50_000).toDF("key")
    with mock.patch.object(joins, "MAX_FILTER_WORDS", most_words):
        filtered_df = joins.bloom_filter_by_key(stored_df, facts, "key")
    assert (
        set(range(1000)) <= set(values(filtered_df, "key"))
        and filtered_df.count() < 2_000
    )
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)


def test_bloom_filter_over_capacity_keeps_all_matches_with_few_false_positives(spark):
    key_expr = "nullif(id, 0) AS key"
    stored_df = spark.range(50_000).selectExpr(key_expr)
    keys_df = spark.range(-50_000, 100).selectExpr(key_expr)
    with mock.patch.object(joins, "MAX_FILTER_WORDS", 250):
        filtered_keys = values(
            joins.bloom_filter_by_key(stored_df, keys_df.union(keys_df), "key"), "key"
        )
    assert filtered_keys[:100] == [None, *range(1, 100)] and len(filtered_keys) < 200


def test_lookup_join_handles_empty_input(spark, facts, as_if_huge):
    assert joins.lookup_join(spark.range(0).toDF("key"), facts, "key").isEmpty()


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("12b", 12), ("10MB", 10 * 2**20)]
)
def test_broadcast_limit_matches_session_config(spark, text, size):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert broadcast_limit(spark) == size


@pytest.mark.parametrize(
    "name",
    [
        "amount_percentiles",
        "corrected_summary_merge",
        "fraud_fund_tracing",
        "fraud_rings",
        "late_rows_missed",
        "load_audit",
        "recipient_velocity",
        "source_upsert",
        "stalled_runs",
        "transfer_cycles",
        "unusual_sender_amounts",
    ],
)
def test_large_table_code_paths_match_reference_sql(
    spark, awkward_dir, as_if_huge, name
):
    query = get_query_catalog()[name]
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, get_reference_sql(query))


@pytest.mark.parametrize("name", ["account_communities", "txn_anomaly_scores"])
def test_large_and_small_table_code_paths_agree(spark, request, awkward_dir, name):
    expected = get_query_catalog()[name](spark, awkward_dir).collect()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(get_query_catalog()[name](spark, awkward_dir), expected)
