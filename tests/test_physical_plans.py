"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lag,
    lead,
    least,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from edgetally.operators import dashboard, totals
from edgetally.operators.periods import filter_to_slot_range
from edgetally.operators.reports import classify
from edgetally.operators.skew import skew_join_aggregate, with_adjacent_value
from edgetally.plans.catalog import discover_plans
from edgetally.plans.inputs import read_classified_facts
from edgetally.sources.archive import DAILY, MONTHLY, import_facts
from edgetally.sources.json_lines import append_json
from edgetally.sources.landing import read_landed
from edgetally.sources.scratch import materialize
from tests.comparing import assert_tables_equal, compute_expected, get_sample_folder
from tests.odd_tables import write_tables
from tests.rows import (
    NOW,
    at,
    make_response_body,
    make_chunk,
    fact,
    facts,
    make_sampled_group,
    make_landed_df,
    values,
)


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return isolated_session


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


def get_plan_by_name(session, name: str) -> str:
    return physical_plan(discover_plans()[name](session, get_sample_folder("sf0.001")))


@pytest.mark.parametrize(
    "name", ["top_blog", "top_blog_30d", "top_spam_30d", "trending_posts"]
)
def test_rankings_apply_partial_window_group_limit_before_shuffle(session, name):
    assert re.search(r"WindowGroupLimit .* Partial", get_plan_by_name(session, name))


def test_scan_uses_predicate_pushdown_and_column_pruning(session):
    scan = get_plan_by_name(session, "top_blog_30d").partition("PushedFilters")[2]
    assert "GreaterThan(ts," in scan and "In(status," in scan
    assert (
        "struct<zone_id:bigint,ts:timestamp,path:string,status:smallint,est_requests:bigint>"
        in scan
    )


@pytest.mark.parametrize("name", ["top_blog", "top_blog_30d", "label_posts"])
def test_blog_prefix_filter_is_pushed_down(session, name):
    assert "StringStartsWith(path,/blog/)" in get_plan_by_name(session, name)


@pytest.mark.parametrize(
    "name", ["summary", "traffic", "hourly_totals", "scanner_reach", "traffic_spikes"]
)
def test_archive_is_scanned_once(session, name):
    assert get_plan_by_name(session, name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["audit_runs", "audit_truncation", "hour_revisions", "unwrap_hourly_totals"]
)
def test_response_body_is_parsed_once_and_never_shuffled(session, name):
    plan = get_plan_by_name(session, name)
    # Only the primary parse sets this option. Fallback parses run only on bodies that don't match the schema.
    assert plan.count("columnNameOfCorruptRecord") == 1
    assert "Exchange" not in plan.partition("from_json")[2]


def test_cube_rebalances_aggregates_by_zone_block_before_expand(session):
    expand_subplan = get_final_plan(
        totals.build_traffic_cube(
            read_classified_facts(session, get_sample_folder("sf0.001"))
        )
    ).partition("Expand")[2]
    exchange, _, exchange_input = expand_subplan.partition("Exchange ")[2].partition(
        "\n"
    )
    assert re.match(r"hashpartitioning\(zone_block#\d+L, \d+\), REBALANCE", exchange)
    assert "partial_sum" in exchange_input and exchange_input.count("FileScan") == 1


def test_chunks_are_deduplicated_without_shuffling_groups(session):
    assert "Exchange hashpartitioning" not in get_plan_by_name(
        session, "normalize_groups"
    )


def test_responses_are_repartitioned_only_when_input_parallelism_is_low(
    session, tmp_path
):
    parallelism = session.sparkContext.defaultParallelism
    for run_seq in range(parallelism):
        append_json(
            make_landed_df(make_chunk(run_seq, -4, 0, "x" * 100_000)).coalesce(1),
            f"{tmp_path}/many",
        )
    multi_file_df = read_landed(session, f"{tmp_path}/many")
    append_json(multi_file_df.coalesce(1), f"{tmp_path}/one")
    assert "Exchange" not in physical_plan(multi_file_df)
    assert read_landed(session, f"{tmp_path}/one").rdd.getNumPartitions() == parallelism


@pytest.mark.parametrize("layout", [DAILY, MONTHLY], ids=["daily", "monthly"])
def test_time_filters_prune_archive_partitions(location, layout):
    archive_df = import_facts(
        facts(fact(hour=-2000), fact(hour=-30), fact(hour=-1)), location, layout
    ).scan()
    for pruned_df in (
        dashboard.summary(classify(archive_df), NOW, "day"),
        filter_to_slot_range(archive_df, facts(fact(hour=-30))),
    ):
        assert "PartitionFilters: [isnotnull(last_day" in physical_plan(pruned_df)
        assert len(values(pruned_df)) == 1


def test_single_day_adhoc_sql_prunes_partitions(session, tmp_path):
    import_facts(facts(fact(hour=-200), fact(hour=-100), fact()), f"{tmp_path}/archive")
    adhoc_sql = discover_plans()["adhoc_sql"]
    day_range = (at(-120), at(-96))
    windowed_df = adhoc_sql(
        session, str(tmp_path), "SELECT d FROM v_daily_split", day_range
    )
    filtered_df = adhoc_sql(
        session,
        str(tmp_path),
        "SELECT last_day FROM v_partitioned WHERE last_day = '2024-01-26'",
    )
    for pruned_df in (windowed_df, filtered_df):
        assert re.search(
            r"PartitionFilters: \[[^]]*2024-01-26", physical_plan(pruned_df)
        )
        assert values(pruned_df) == [(at(-100).date(),)]


def test_advancing_clock_rescans_only_the_three_recent_views(
    session, tmp_path, monkeypatch
):
    def spy_materialize(df: DataFrame) -> DataFrame:
        scan_counts.append(get_final_plan(df).count("FileScan"))
        return materialize(df)

    scan_counts = []
    expiring_row = fact("/blog/a", 3, hour=-24 * 28)
    stored_rows = [
        expiring_row,
        expiring_row,
        fact(None, hour=-9),
        fact("", None, hour=-9, country=None),
        fact(zone=None),
    ]
    chunk = make_chunk(1, -2, 0, make_response_body(make_sampled_group(-1, "/blog/b")))
    input_dir = write_tables(
        tmp_path,
        {
            "requests_hourly": [*stored_rows, fact("/gone")],
            "landed_responses": [chunk, chunk],
        },
    )
    monkeypatch.setattr("edgetally.plans.publishing.materialize", spy_materialize)
    views_df = discover_plans()["live_views"](session, input_dir)
    assert_tables_equal(views_df.toArrow(), compute_expected(input_dir, "live_views"))
    assert sum(scan_counts) == 6 + 6 + 3
    stages_per_file_df = views_df.groupBy(input_file_name()).agg(
        count_distinct("stage").alias("stages")
    )
    assert set(values(stages_per_file_df, "stages")) == {(1,)}


def test_skew_join_aggregate_splits_skewed_partition(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 100_000, numPartitions=8).withColumn(
        "key", least("id", lit(100))
    )
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df: DataFrame) -> bool:
        total_df = joined_df.agg(F.sum(col("id") * col("count")))
        total_df.collect()
        return "skew=true" in physical_plan(total_df)

    assert uses_skew_join(skew_join_aggregate(skewed_df, counts_df, "key"))
    assert not uses_skew_join(skewed_df.join(counts_df, "key"))


@pytest.mark.parametrize("step", [lag, lead])
def test_with_adjacent_value_matches_window_and_distributes_hot_key(session, step):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    id_col = col("id")
    skewed_df = session.range(-3000, 3000).select(
        when(id_col % 7 == 0, id_col % 100).alias("key"),
        nullif(id_col, lit(1)).alias("position"),
        nullif(F.hash(id_col) % 3, lit(0)).alias("value"),
    )
    actual_df = with_adjacent_value(
        skewed_df, "adjacent", step, "value", ["key"], "position", stretch_bits=6
    )
    expected_df = skewed_df.withColumn(
        "adjacent", step("value").over(Window.partitionBy("key").orderBy("position"))
    )
    assert sorted(actual_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
    partition_counts = (
        actual_df.groupBy(spark_partition_id())
        .agg(count("adjacent").alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partition_counts) < 0.5 * sum(
        partition.rows for partition in partition_counts
    )
