"""Test the shared execution utilities and the physical plans that Spark generates for them."""

import re
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankmargin.functions.vectors import vector_literal
from rankmargin.operators.svm.admm import training_blocks
from rankmargin.plans import joins, reduce, sizing, workspace
from rankmargin.plans.concurrency import evaluate_pipelined
from rankmargin.plans.frames import create_local_df
from rankmargin.plans.windows import running_max, running_sum, with_running_aggregates
from rankmargin.queries import matrix, model_error, rankings, svm_evaluation
from rankmargin.queries.inputs import load_labelled_points, load_stored_model
from rankmargin.streaming.factors import UserFactorUpdater
from tests.support.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_running_aggregates_span_range_partitions(spark, fine_grained):
    values = np.random.default_rng(0).integers(-9, 99, 500).tolist()
    groups = {"before": values[:3], "hot": values, "later": values[:70]}
    rows, expected = [], []
    for key, group_values in groups.items():
        sparse_values = [
            n if t % 200 == 150 else None for t, n in enumerate(group_values)
        ]
        rows += [
            (key, t, *pair) for t, pair in enumerate(zip(group_values, sparse_values))
        ]
        running_maxima = [
            max((n for n in sparse_values[: t + 1] if n is not None), default=None)
            for t in range(len(sparse_values))
        ]
        expected += [
            (key, t, *pair)
            for t, pair in enumerate(zip(accumulate(group_values), running_maxima))
        ]
    df = create_local_df(spark, rows[::-1], "key string, t int, n int, rare int")
    result_df = with_running_aggregates(
        df, ["key"], ["t"], total=running_sum("n"), peak=running_max("rare")
    )
    assert_same_rows(result_df.drop("n", "rare"), expected)


def test_sum_over_batches_tree_reduces_many_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(reduce, "MERGE_BYTES", 48)

    def add_batch(acc, batch):
        acc += len(batch), batch["id"].to_numpy().sum()

    assert reduce.sum_over_batches(
        spark.range(0, 100, 1, 11), (2,), add_batch
    ).tolist() == [100, 4950]


def test_evaluate_pipelined_preserves_order_and_prefetches_one_state(spark):
    generated = []
    states = (generated.append(n) or n for n in range(9))
    results = evaluate_pipelined(spark, states, lambda n: n * n)
    assert [next(results) for _ in range(3)] == [
        (0, 0),
        (1, 1),
        (2, 4),
    ] and generated == [0, 1, 2, 3]
    assert [state for state, _ in results] == [3, 4, 5, 6, 7, 8]


def test_task_count_bounds_rows_per_task(spark):
    assert sizing.task_count(spark, 0, 100) == 1
    assert 10**10 <= sizing.task_count(spark, 10**12, 100) < 10**10 + 1000


def test_checkpoints_use_session_checkpoint_dir(spark, tmp_path):
    shared_dir = spark.conf.get(workspace.CHECKPOINT_DIR_CONF)
    assert workspace.new_folder(spark, "output").startswith(shared_dir)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    workspace.checkpoint(spark.range(3))
    assert shared_dir in spark.sparkContext.getCheckpointDir() and not list(
        tmp_path.glob("*/rdd-*")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, built, plan_of):
    plan = plan_of(matrix.rating_cells(spark, built.folder), "formatted")
    assert "ReadSchema: struct<item_id:bigint,user_id:bigint,rating:double>" in plan
    assert (
        re.search(r"PushedFilters: .*LessThan\(rating,Infinity\)", plan)
        and "partial_sum" in plan
    )


def test_stored_vector_lookup_uses_partition_pruning(spark, built, tmp_path, plan_of):
    model = load_stored_model(spark, built.folder)
    keys_df = create_local_df(spark, [model.users.first()[:1]], "user_id bigint")
    result_df = UserFactorUpdater(spark, str(tmp_path), model).tables.read(
        "users", only=keys_df
    )
    assert re.search(
        r"PartitionFilters: \[.*\(part#\d+ = \d+\)\]", plan_of(result_df, "formatted")
    )
    assert result_df.count() == 1


def test_sampling_runs_before_first_shuffle(spark, built, plan_of):
    plan = plan_of(model_error.sampled_reconstruction_error(spark, built.folder))
    assert re.search(
        r"Filter .*xxhash64.*\n.*FileScan parquet \[item_id\S+,user_id\S+,rating", plan
    )


def test_top_k_limit_is_applied_before_shuffle(spark, built, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(model_error.worst_predicted_cells(spark, built.folder)),
    )


@pytest.mark.parametrize(
    "query",
    [
        rankings.top_users_per_item,
        svm_evaluation.svm_objective,
        svm_evaluation.decision_boundary,
    ],
)
def test_pairwise_queries_avoid_cross_joins(spark, built, plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query(spark, built.folder)))


def test_block_fit_shuffles_states_but_not_points(spark, built, plan_of):
    with training_blocks(load_labelled_points(spark, built.folder), 16) as blocks:
        centers_df = blocks.groups.withColumn("center", vector_literal([0] * 17))
        blocks.fit(centers_df, 1.0).select(F.count("*")).collect()
        plan_above_cache = plan_of(blocks.fit(centers_df, 1.0)).split(
            "InMemoryTableScan"
        )[0]
    assert "CoGroups" in plan_above_cache and "Exchange" not in plan_above_cache


def test_lookup_join_salts_hot_key_across_partitions(spark, fine_grained, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS key")
    lookup_table = workspace.checkpoint_with_count(
        skewed_df.filter("key < 2900").groupBy("key").count()
    )
    joined_df = joins.look_up(skewed_df, lookup_table, "key", "count", "id", 2)
    rows = joined_df.select("id", "count", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, 2000 if n < 2000 else 1) for n in range(2900)
    ]
    assert np.bincount([row[2] for row in rows]).max() < 900
