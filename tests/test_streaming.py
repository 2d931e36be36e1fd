"""Tests for streaming jobs on small hand-written batches with duplicates, late data and crashes."""

from datetime import date, datetime, timedelta
from itertools import count

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.plans.frames import create_local_df
from rankmargin.sources.tables import SCHEMAS
from rankmargin.streaming import requests as request_streams
from rankmargin.streaming.factors import StreamingDsgdTrainer, UserFactorUpdater
from rankmargin.streaming.plumbing import stream_lines, stream_table
from rankmargin.streaming.points import PointScorer, StreamingSvmTrainer
from rankmargin.streaming.ratings import (
    DailyErrorMonitor,
    RatingStatsAggregator,
    RatingFileIngest,
)
from rankmargin.streaming.requests import OutcomeMatcher, RequestResponder
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_vectors
from tests.support.faults import crash_at_commit
from tests.support.frames import make_factors_df, write_text_files

JANUARY = datetime(2025, 1, 5, 23, 59)
JUNE = datetime(2025, 6, 5)
WEEK = timedelta(hours=168)
TICK = timedelta(microseconds=1)


@pytest.fixture
def model(spark):
    item_factors = make_factors_df(spark, "item", {1: [1, 2], 2: [0, 1]})
    return FactorModel(item_factors, make_factors_df(spark, "user", {1: [1, 1]}), 2)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a table's source directory and returns its stream."""
    batch_ids = count()

    def append_batch(table, *rows):
        source_dir = f"{tmp_path}/{table}"
        create_local_df(spark, rows, SCHEMAS[table]).coalesce(1).write.parquet(
            f"{source_dir}/{next(batch_ids)}"
        )
        return stream_table(spark, source_dir, table)

    return append_batch


def process_available_batches(job, *streams):
    job.start(*streams, available_now=True).awaitTermination()
    return job


def make_rating_row(rating_id, item_id, user_id, rating, event_time=JUNE):
    return rating_id, item_id, user_id, rating, event_time, JUNE


@pytest.mark.parametrize(
    "once_visible", [False, True], ids=["before the commit", "after the commit"]
)
def test_rows_are_processed_exactly_once_after_crash(
    spark, tmp_path, arrive, once_visible
):
    output_dir = f"{tmp_path}/out"
    first = make_rating_row(1, 1, 1, 4.0)
    second = make_rating_row(2, 1, 2, 0.0, None)
    stream = arrive("ratings", first, first, make_rating_row(3, None, 1, 5.0))
    with crash_at_commit(1, once_visible), pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        process_available_batches(RatingStatsAggregator(spark, output_dir), stream)

    job = process_available_batches(
        RatingStatsAggregator(spark, output_dir), arrive("ratings", second, first)
    )

    assert_same_rows(
        job.counts(), [("item", 1, 2, 2.0), ("user", 1, 1, 4.0), ("user", 2, 1, 0.0)]
    )
    assert_same_rows(job.tables.read("seen").select("rating_id"), [(1,), (2,)])


def test_file_ingest_sums_repeated_lines_and_quarantines_malformed_lines(
    spark, tmp_path
):
    for batch_id, lines in enumerate(
        [["1,1,2", "1,1,2", "2,1,3", "oops"], ["2,1,-3", "1,1,2"]]
    ):
        write_text_files(tmp_path / "in" / str(batch_id), lines)
        job = process_available_batches(
            RatingFileIngest(spark, f"{tmp_path}/out"),
            stream_lines(spark, f"{tmp_path}/in"),
        )
    assert_same_rows(job.cells(), [(1, 1, 6.0, 3), (2, 1, 0.0, 2)])
    assert_same_rows(job.quarantine(), [("1.txt", "oops", "bad_fields")])


def test_late_rating_updates_metrics_for_its_event_date(spark, tmp_path, arrive, model):
    job = DailyErrorMonitor(spark, f"{tmp_path}/out", model)
    process_available_batches(
        job,
        arrive(
            "ratings",
            make_rating_row(1, 1, 1, 4.0, JANUARY),
            make_rating_row(2, 9, 1, 4.0),
        ),
    )
    process_available_batches(
        job,
        arrive(
            "ratings",
            make_rating_row(3, 1, 1, 2.0, JANUARY),
            make_rating_row(2, 9, 1, 4.0),
        ),
    )
    assert_same_rows(
        job.days(),
        [(date(2025, 1, 5), 2, 0, 0.0, 1.0), (JUNE.date(), 0, 1, None, None)],
    )


def test_request_uses_user_vector_as_of_request_time(spark, tmp_path, arrive, model):
    updates = [
        (1, 1, [2, 2], JUNE),
        (2, 1, [3, 3], JUNE),
        (3, 1, [9], JUNE),
        (4, 1, [0, 0], JUNE + TICK),
    ]
    updates = create_local_df(spark, updates * 2, SCHEMAS["factor_updates"])
    job = RequestResponder(spark, f"{tmp_path}/out", model, updates)
    process_available_batches(
        job,
        arrive(
            "prediction_requests", (1, 1, 1, JUNE), (2, 9, 1, JUNE), (3, 1, None, JUNE)
        ),
    )
    process_available_batches(
        job, arrive("prediction_requests", (1, 1, 1, JUNE), (4, 1, 1, JUNE - TICK))
    )
    assert_same_rows(
        job.answers(), [(1, 2, 9.0), (2, 2, None), (3, None, None), (4, None, 3.0)]
    )


def test_requests_and_ratings_join_in_either_arrival_order(
    spark, tmp_path, arrive, model
):
    job = OutcomeMatcher(spark, f"{tmp_path}/out", model)
    boundary_ratings = [
        make_rating_row(i, 1, 1, 4.0, JUNE + delay)
        for i, delay in enumerate([-TICK, 0 * TICK, WEEK, WEEK + TICK])
    ]
    early_rating = make_rating_row(9, 2, 7, 5.0, JANUARY + WEEK - TICK)
    for requests, ratings in [
        ([(1, 1, 1, JUNE)], [early_rating]),
        ([(1, 1, 1, JUNE), (2, 2, 7, JANUARY)], [*boundary_ratings, early_rating]),
    ]:
        process_available_batches(
            job, arrive("prediction_requests", *requests), arrive("ratings", *ratings)
        )
    expected = [
        (1, 1, 4.0, 0, 3.0),
        (1, 2, 4.0, 604_800, 3.0),
        (2, 9, 5.0, 604_799, None),
    ]
    assert_same_rows(job.outcomes(), expected)


def test_salted_join_returns_all_matches_for_hot_key(
    spark, tmp_path, arrive, model, monkeypatch
):
    monkeypatch.setattr(request_streams, "REQUESTS_PER_SALT", 4)
    requests = arrive(
        "prediction_requests", *((i, 1 + i // 20, 1, JUNE) for i in range(21))
    )
    ratings = arrive(
        "ratings",
        *(make_rating_row(i, 1 + i // 3, 1, 4.0, JUNE + WEEK) for i in range(4)),
    )
    job = process_available_batches(
        OutcomeMatcher(spark, f"{tmp_path}/out", model), requests, ratings
    )
    expected = [
        *((request_id, i) for request_id in range(20) for i in range(3)),
        (20, 3),
    ]
    assert_same_rows(job.outcomes().select("request_id", "rating_id"), expected)


def corrupt_table_files(table_dir):
    """Overwrite a table's Parquet files with invalid bytes so any batch that reads them fails."""
    files = list(table_dir.glob("*/part=*/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


def test_batch_prunes_partitions_outside_its_time_range(spark, tmp_path, arrive, model):
    matcher = OutcomeMatcher(spark, f"{tmp_path}/matches", model)
    aggregator = RatingStatsAggregator(spark, f"{tmp_path}/counts")

    def process_event(event_id, event_time):
        ratings = arrive("ratings", (event_id, 1, 1, 4.0, event_time, event_time))
        process_available_batches(
            matcher,
            arrive("prediction_requests", (event_id, 1, 1, event_time)),
            ratings,
        )
        process_available_batches(aggregator, ratings)

    process_event(1, JANUARY)
    corrupt_table_files(tmp_path / "matches/tables/events")
    corrupt_table_files(tmp_path / "counts/tables/seen")
    process_event(2, JUNE)
    assert_same_rows(
        matcher.outcomes().select("request_id", "rating_id"), [(1, 1), (2, 2)]
    )


def apply_sgd_steps(q, steps, learning_rate):
    for p, rating in steps:
        q = q + learning_rate * (
            2 * (rating - np.dot(p, q)) * np.array(p) - 0.02 * np.array(q)
        )
    return np.array(q).tolist()


def test_user_factor_updates_apply_each_rating_once_in_order(
    spark, tmp_path, arrive, model
):
    batches = [
        [
            make_rating_row(2, 2, 1, 1.0),
            make_rating_row(1, 1, 1, 5.0),
            make_rating_row(3, 9, 1, 5.0),
            make_rating_row(4, 1, 3, 0.0),
        ],
        [
            make_rating_row(2, 2, 1, 1.0),
            make_rating_row(5, 1, 1, 2.0),
            make_rating_row(6, 1, 2, 4.0),
        ],
    ]
    for batch in batches:
        job = process_available_batches(
            UserFactorUpdater(spark, f"{tmp_path}/out", model, rate=0.05),
            arrive("ratings", *batch),
        )
    existing_user_vector = apply_sgd_steps(
        [1, 1], [([1, 2], 5), ([0, 1], 1), ([1, 2], 2)], 0.05
    )
    assert_same_rows(
        job.users(),
        [
            (1, existing_user_vector, 3),
            (2, apply_sgd_steps([0, 0], [([1, 2], 4)], 0.05), 1),
        ],
    )


def test_streaming_dsgd_adds_new_ids_and_fits_ratings(spark, tmp_path, arrive, model):
    for start_id in (0, 100):
        batch = [
            make_rating_row(i, 1 + 2 * (i % 2), i % 3, 5.0)
            for i in range(start_id, start_id + 150)
        ]
        job = process_available_batches(
            StreamingDsgdTrainer(spark, f"{tmp_path}/out", model),
            arrive("ratings", *batch),
        )
    vectors = collect_vectors(job.vectors())
    assert_same_rows(
        job.vectors().filter("side = 'item'").select("id", "n"),
        [(1, 125), (2, 0), (3, 125)],
    )
    assert job.tables.facts()["n_done"] == 10_250 and vectors["item", 2].tolist() == [
        0,
        1,
    ]
    assert (
        np.abs(brute_force.compute_errors([row[1:4] for row in batch], vectors)).max()
        < 0.5
    )


def test_points_are_scored_or_quarantined_once(spark, tmp_path, arrive):
    models = create_local_df(
        spark,
        [(1, [-1, 0], 0, 1, JUNE), (2, [1, 0], 0, 1, JUNE)],
        SCHEMAS["svm_models"],
    )
    job = PointScorer(spark, f"{tmp_path}/out", models, 2)
    first_batch = [
        (1, 0, [0, 5], 1, JUNE),
        (2, 0, [1], 1, JUNE),
        (3, 0, [1, 1], 1, None),
    ]
    process_available_batches(job, arrive("points", *first_batch))
    process_available_batches(
        job,
        arrive(
            "points", *first_batch, (4, 0, [-1, 0], 1, JUNE), (5, 0, [1, 0], 0, JANUARY)
        ),
    )
    assert_same_rows(
        job.days(), [(JUNE.date(), 2, 1, 1, 2, 0.5), (JANUARY.date(), 1, 0, 1, 0, None)]
    )
    assert_same_rows(
        job.scored().select("point_id", "prediction"), [(1, 1), (3, 1), (4, -1), (5, 1)]
    )
    assert_same_rows(
        job.quarantine().select("point_id", "features", "reason"),
        [(2, [1.0], "wrong_width")],
    )


def test_streaming_svm_retains_state_across_batches(spark, tmp_path, arrive):
    rng = np.random.default_rng(0)
    features = rng.standard_normal((903, 3))
    labels = np.sign(features @ [1, -2, 0.5] + 0.5 + rng.standard_normal(903))
    labels[-3:] *= -1
    rows = [(i, 0, x, y, JUNE) for i, (x, y) in enumerate(zip(features, labels))]
    for batch in (rows[:300], rows[300:900], [(999, 0, None, 1, JUNE)], rows[900:]):
        job = process_available_batches(
            StreamingSvmTrainer(spark, f"{tmp_path}/out", 3), arrive("points", *batch)
        )
    model = job.model().first()
    signed_features = labels[:, None] * np.c_[features, np.ones(903)]
    objective = brute_force.svm_objective(
        signed_features, np.array([*model.weights, model.bias])
    )
    assert model.n_rows == 903
    assert objective <= 1.02 * brute_force.svm_objective(
        signed_features, brute_force.fit_svm(signed_features)
    )
