"""Test that training avoids shuffling or accumulating copies of user vectors when users >> items."""

import time
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext

from rankmargin.jobs import resumable
from rankmargin.jobs.factorize_files import train_dsgd
from rankmargin.jobs.publishing import ModelRegistry, refresh_and_publish
from rankmargin.jobs.rate_search import search_rates
from rankmargin.kernels.ridge import Penalty
from rankmargin.operators.factorization import als
from rankmargin.operators.factorization.completion import complete_matrix
from rankmargin.operators.factorization.factors import FactorModel, init_factors
from rankmargin.operators.factorization.offsets import fit_offsets_and_factors
from rankmargin.operators.svm.preferences import build_preference_points
from rankmargin.operators.svm.training import fit_svm
from rankmargin.plans import sizing, workspace
from rankmargin.sources.versions import VersionedStore
from rankmargin.streaming.factors import StreamingDsgdTrainer
from tests.support import brute_force
from tests.support.compare import assert_same_rows, assert_same_vectors, collect_vectors
from tests.support.faults import SimulatedCrash, crash_at_commit
from tests.support.frames import make_factors_df, make_ratings_df
from tests.support.shuffles import shuffle_meter

ITEMS = range(-3, 9)
USERS = range(-50, 250)
RANK = 3
_random = np.random.default_rng(5)
VECTORS = {
    (side, key): _random.random(RANK)
    for side, keys in (("item", ITEMS), ("user", USERS))
    for key in keys
}
# Includes duplicate (item, user) pairs and zero or negative cells. The last item and the last
# user have no ratings.
RATINGS = [
    (int(_random.choice(ITEMS[:-1])), int(user), float(_random.integers(-1, 6)))
    for user in _random.choice(USERS[:-1], 2000)
]


@pytest.fixture(autouse=True)
def only_items_fit(monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 4000)


@pytest.fixture
def ratings(spark):
    return make_ratings_df(spark, RATINGS)


@pytest.fixture
def model(spark):
    items_df, users_df = (
        make_factors_df(spark, side, {key: VECTORS[side, key].tolist() for key in keys})
        for side, keys in (("item", ITEMS), ("user", USERS))
    )
    return FactorModel(items_df, users_df, RANK)


def list_checkpoints(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def train_chunked_and_unchunked(spark, monkeypatch, module, train_fn, min_rows_saved):
    """Train with and without user chunking and return both results.

    Chunking is disabled by simulating a user with too many ratings. Asserts that chunking
    reduces the number of shuffled rows by more than `min_rows_saved`.
    """
    with shuffle_meter(spark) as chunked_shuffle:
        result = train_fn()
    monkeypatch.setattr(module, "MOST_RATINGS_PER_USER", 0)
    with shuffle_meter(spark) as tiled_shuffle:
        expected = train_fn()
    assert chunked_shuffle["rows"] < tiled_shuffle["rows"] - min_rows_saved
    return result, expected


def test_dsgd_checkpoints_updated_vectors_and_resumes_from_them(
    spark, ratings, model, tmp_path
):
    run_dir = str(tmp_path)
    vectors = dict(VECTORS)
    n_done = 10_000
    resumable.init_dsgd_run(
        model, run_dir, iterations=4, num_blocks=8, decay=0.6, n_done=n_done
    )
    trace = [(0, 0, brute_force.squared_error(RATINGS, vectors))]
    for stratum in range(4):
        n_updates = brute_force.run_stratum_sgd(RATINGS, vectors, 8, stratum, n_done)
        n_done += n_updates
        trace.append(
            (stratum + 1, n_updates, brute_force.squared_error(RATINGS, vectors))
        )

    with crash_at_commit(4), pytest.raises(SimulatedCrash):
        resumable.resume_dsgd_run(ratings, run_dir)
    store = VersionedStore(spark, run_dir)
    updated_df = store.read(store.latest().tables["moved"]).filter("iteration = 1")
    first_stratum = [row for row in RATINGS if (row[1] - row[0]) % 8 == 0]
    assert_same_rows(
        updated_df.select("side", "id"), brute_force.count_ratings_by_id(first_stratum)
    )
    assert_same_rows(resumable.resume_dsgd_run(ratings, run_dir), trace)
    assert_same_vectors(
        collect_vectors(resumable.read_checkpoint_table(spark, run_dir, "vectors")),
        vectors,
    )


def test_extra_learning_rates_add_no_shuffle(spark, ratings, model, tmp_path):
    cells = brute_force.aggregate_positive_cells(RATINGS)
    vectors = dict(VECTORS)
    shuffled_rows = []
    for rates in ([0.002], [0.002, 5.0]):
        with shuffle_meter(spark) as shuffle_metrics:
            log = search_rates(
                ratings, model, f"{tmp_path}/{len(rates)}", rates
            ).collect()
        shuffled_rows.append(shuffle_metrics["rows"])
    brute_force.run_constant_rate_sgd(cells, vectors, 0.002)
    assert log[1].loss == pytest.approx(brute_force.penalized_loss(cells, vectors)[2])
    assert log[2].diverged and shuffled_rows[1] == shuffled_rows[0]


def test_extra_dsgd_iterations_on_files_do_not_reshuffle_users(spark, tmp_path):
    (tmp_path / "in").write_text(
        "".join(f"{i + 4},{u + 51},{r}\n" for i, u, r in RATINGS)
    )
    shuffled_rows = []
    for iterations in (1, 3):
        with shuffle_meter(spark) as shuffle_metrics:
            train_dsgd(
                spark,
                f"{tmp_path}/in",
                f"{tmp_path}/{iterations}",
                iterations=iterations,
                rank=2,
            )
        shuffled_rows.append(shuffle_metrics["rows"])
    assert shuffled_rows[1] < shuffled_rows[0] + len(USERS)


def test_priors_are_shuffled_once(spark, ratings, model, monkeypatch):
    prior = FactorModel(
        model.items.filter("item_id > 0"), model.users.filter("user_id > 0"), RANK
    )

    def train():
        return als.fit_als(
            ratings, model.items, RANK, 2, Penalty(per_vector=10), prior
        )[0]

    fits = train_chunked_and_unchunked(spark, monkeypatch, als, train, len(RATINGS))
    assert_same_vectors(*(collect_vectors(fit.vectors()) for fit in fits))


def test_fit_offsets_and_factors_avoids_tile_shuffle(spark, ratings, monkeypatch):
    def train():
        return fit_offsets_and_factors(ratings, rank=2, iterations=1).interactions

    fits = train_chunked_and_unchunked(spark, monkeypatch, als, train, len(RATINGS))
    assert_same_vectors(*(collect_vectors(fit.vectors()) for fit in fits))


def test_matrix_completion_iteration_shuffles_only_user_vectors(spark):
    cells_df = make_ratings_df(spark, brute_force.aggregate_positive_cells(RATINGS))
    shuffled_rows = []
    for iterations in (1, 2):
        with shuffle_meter(spark) as shuffle_metrics:
            complete_matrix(cells_df, 2, iterations)
        shuffled_rows.append(shuffle_metrics["rows"])
    assert shuffled_rows[1] < shuffled_rows[0] + 2 * len(USERS)


def test_scratch_context_cleans_up_only_its_own_files_on_failure(spark, ratings):
    outer_df = workspace.checkpoint(ratings)
    existing_files = list_checkpoints(spark) | list_shuffle_files(spark)
    with pytest.raises(SimulatedCrash), workspace.scratch(spark):
        counts_df = outer_df.groupBy("user_id").count()
        workspace.checkpoint(counts_df)
        raise SimulatedCrash
    assert list_checkpoints(spark) <= existing_files
    deadline = time.monotonic() + 20
    while list_shuffle_files(spark) - existing_files:
        assert time.monotonic() < deadline
        time.sleep(0.1)
    assert outer_df.count() == len(RATINGS)
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_CONF) == "false"


def test_micro_batch_writes_tables_without_leaking_checkpoints(
    spark, ratings, model, tmp_path
):
    metadata_exprs = (
        "monotonically_increasing_id() AS rating_id",
        "timestamp_ntz'2025-01-01' AS loaded_at",
    )
    events_df = ratings.selectExpr("*", *metadata_exprs)
    events_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(events_df.schema).parquet(f"{tmp_path}/inbox")
    trainer = StreamingDsgdTrainer(spark, f"{tmp_path}/job", model)
    existing_checkpoints = list_checkpoints(spark)
    trainer.start(stream_df, available_now=True).awaitTermination()
    assert list_checkpoints(spark) <= existing_checkpoints
    assert sum(row.n for row in trainer.vectors().collect()) == 2 * len(RATINGS)


def test_hot_key_moments_do_not_allocate_a_vector_per_rating():
    rng, n_ratings = np.random.default_rng(0), 200_000
    fixed_factors = rng.random((50, 20))
    values = rng.random(n_ratings)
    factor_indices = rng.integers(50, size=n_ratings)
    tracemalloc.start()
    try:
        ((_, (moments,)),) = als._moments(
            np.array([n_ratings]), fixed_factors, factor_indices, values
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    rows = np.c_[fixed_factors[factor_indices], values]
    assert peak_bytes < rows.nbytes / 2
    np.testing.assert_allclose(moments, rows.T @ rows)


def test_refresh_validation_does_not_shuffle_ratings_by_item(
    spark, ratings, model, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    validation_ratings = 10 * RATINGS
    registry.publish(registry.register(model))
    with (
        workspace.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        shuffle_meter(spark) as shuffle_metrics,
    ):
        result_df = refresh_and_publish(
            registry, ratings, make_ratings_df(spark, validation_ratings), iterations=1
        )
    assert shuffle_metrics["rows"] < 4 * len(validation_ratings)
    models = VECTORS, collect_vectors(result_df)
    expected = [
        brute_force.rmse(brute_force.compute_errors(RATINGS, vectors))
        for vectors in models
    ]
    assert list(result_df["old_rmse", "new_rmse"].first()) == pytest.approx(expected)
