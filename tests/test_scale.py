"""Test the query plan properties that let jobs scale to large, skewed datasets."""

import pytest

from creditweir import Warehouse
from creditweir.analytics import queries as analytics
from creditweir.events.log_entries import (
    event_key,
    get_new_audit_entries,
    get_new_raw_entries,
)
from creditweir.events.versions import UPSERT_IF_NEWER, flatten
from creditweir.monitoring import queries as monitoring
from creditweir.operators import bloom, running
from creditweir.operators.grouping import aggregate, top_row_per_key
from creditweir.operators.joins import broadcast_if_small, lookup_join
from creditweir.operators.merge import plan_merge
from creditweir.operators.running import RunningAggregate, slice_by_minute, with_running
from creditweir.plans import queries as batch
from creditweir.plans.staging import build_change_feed
from creditweir.sources import schemas
from creditweir.sources.inputs import read_table
from tests.losses import losing_machines
from tests.made_up import BASE_TIME, make_raw_row
from tests.support import assert_same_rows, make_df, collect_rows


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', md5(string(id))) AS key",
        "timestamp_seconds(id) AS instant",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_to_aggregate_splits_skewed_partition(skewed, settings, how):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    totals_df = aggregate(skewed, ["key"], total="count(*)")
    assert "skew=true" in get_final_plan(lookup_join(skewed, totals_df, ["key"], how))


@pytest.mark.parametrize("slices", [slice_by_minute("instant"), None])
def test_running_count_distributes_hot_key_across_tasks(skewed, settings, slices):
    settings("spark.sql.shuffle.partitions", "32")
    numbered_df = with_running(
        skewed, ["key"], ["instant"], slices, earlier=RunningAggregate("sum", "1")
    )
    hot_key_df = numbered_df.selectExpr("*", "spark_partition_id() AS task").filter(
        "key = 'hot'"
    )
    tasks = aggregate(
        hot_key_df, ["task"], size="count(*)", right="every(earlier = id / 3)"
    ).collect()
    assert all(task["right"] for task in tasks)
    assert max(task["size"] for task in tasks) < 30_000 / 2


def test_top_row_per_key_uses_partial_aggregation_before_shuffle(skewed):
    pre_shuffle_plan = get_final_plan(
        top_row_per_key(skewed, ["key"], ["id"])
    ).rpartition("Exchange")[2]
    assert "partial_max" in pre_shuffle_plan


def count_shuffled_rows(df):
    """Run the query and return the total shuffle records written across all exchanges."""

    def sum_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        child_total = sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_incremental_batch_does_not_shuffle_target_tables(spark, settings, tmp_path):
    def make_id_df(start, count, schema):
        id_exprs = [
            f"string(id) AS {key}" for key in ("event_id", "audit_id", "evaluation_id")
        ]
        return spark.range(start, start + count).selectExpr(*id_exprs).to(schema)

    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(spark, str(tmp_path))
    for table in (warehouse.raw, warehouse.audit, warehouse.staging):
        table.replace(make_id_df(0, 200_000, table.layout.schema))
    events_df = make_id_df(-500, 1000, schemas.RAW).selectExpr("*", event_key())
    for new_rows_df in (
        get_new_raw_entries(events_df, warehouse.raw),
        get_new_audit_entries(make_id_df(-500, 1000, schemas.AUDIT), warehouse.audit),
        plan_merge(
            warehouse.staging, make_id_df(-500, 1000, schemas.STAGING), UPSERT_IF_NEWER
        ),
    ):
        assert new_rows_df.count() == 500
        assert 0 < count_shuffled_rows(new_rows_df) < 6000


def test_change_feed_shuffles_only_staging_rows_referenced_in_raw_log(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    staging_df = (
        spark.range(200_000)
        .selectExpr("string(id) AS evaluation_id")
        .to(schemas.STAGING)
    )
    raw_rows = [
        make_raw_row(str(n), BASE_TIME, evaluation_id=str(n)) for n in range(-20, 80)
    ]
    change_feed_df = build_change_feed(
        make_df(spark, raw_rows, schemas.RAW), staging_df
    )
    assert dict(change_feed_df.groupBy("merge_action").count().collect()) == {
        "insert": 20,
        "keep": 80,
    }
    assert 0 < count_shuffled_rows(change_feed_df) < 1000


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_WORDS", 200)
    keys_df = spark.range(20_000).selectExpr(
        "string(nullif(id, 0)) AS key", "id < 1000 AS wanted"
    )
    filtered_df = bloom.apply_bloom_filter(keys_df, keys_df.filter("wanted"), ["key"])
    match_counts = dict(filtered_df.groupBy("wanted").count().collect())
    assert match_counts[True] == 1000 and match_counts[False] < 400


def test_broadcast_hint_is_applied_only_for_small_row_counts(skewed):
    assert broadcast_if_small(skewed, 10**9) is skewed
    assert broadcast_if_small(skewed, 10) is not skewed


def test_filter_on_payload_field_does_not_reparse_json(spark, sample_dir):
    versions_df = flatten(
        read_table(spark, sample_dir, "raw_events"), ["evaluation_id", "status"]
    )
    plan = get_final_plan(
        versions_df.filter("status = 'DENIED' AND evaluation_id IS NOT NULL")
    )
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<payload:string,published_at:timestamp>" in plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.duration_percentiles,
        analytics.evaluation_version_history,
        analytics.kpi_rollup,
        analytics.status_transitions,
        analytics.store_approval_outliers,
    ],
)
def test_report_branches_share_one_file_scan(spark, sample_dir, query):
    assert get_final_plan(query(spark, sample_dir)).count("FileScan") == 1


def test_version_history_without_hot_keys_uses_one_shuffle(spark, awkward_dir):
    plan = get_final_plan(analytics.evaluation_version_history(spark, awkward_dir))
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [analytics.evaluation_version_history, monitoring.late_event_report]
)
def test_slicing_hot_keys_preserves_results(spark, awkward_dir, monkeypatch, query):
    unsliced_rows = collect_rows(query(spark, awkward_dir))
    monkeypatch.setattr(running, "_MAX_UNSLICED_ROWS", 5)
    sliced_df = query(spark, awkward_dir)
    assert "_slice" in sliced_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(collect_rows(sliced_df), unsliced_rows)


def test_staging_rebuild_is_unaffected_by_task_and_shuffle_loss(spark, awkward_dir):
    def rebuild_staging():
        return collect_rows(
            batch.rebuild_staging_from_raw(spark, awkward_dir).drop("ingested_at")
        )

    baseline_rows = rebuild_staging()
    with losing_machines(spark, every=1):
        assert_same_rows(rebuild_staging(), baseline_rows)
