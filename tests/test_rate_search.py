"""Test the learning rate search against a sequential reference, including crash recovery."""

from math import isfinite

import numpy as np
import pytest

from rankmargin.__main__ import main
from rankmargin.jobs.rate_search import load_best_model, read_log, search_rates
from rankmargin.operators.factorization.factors import FactorModel, init_factors
from rankmargin.queries.inputs import load_rating_log, load_stored_model
from tests.support import brute_force
from tests.support.compare import assert_same_rows, assert_same_vectors, collect_vectors
from tests.support.faults import SimulatedCrash, crash_at_commit
from tests.support.frames import (
    make_factors_df,
    make_low_rank_ratings,
    make_ratings_df,
    write_text_files,
)


def run_sequential_search(ratings, vectors, rates):
    """Run the search sequentially and return its log and the vectors from the best epoch."""
    cells = brute_force.aggregate_positive_cells(
        brute_force.filter_ratings_with_vectors(ratings, vectors)
    )
    initial_loss = brute_force.penalized_loss(cells, vectors)[2]
    log, best = [(0, None, len(cells), initial_loss, False)], (
        initial_loss,
        0,
        dict(vectors),
    )
    for epoch, rate in enumerate(rates, 1):
        with np.errstate(all="ignore"):
            brute_force.run_constant_rate_sgd(cells, vectors, rate)
            loss = brute_force.penalized_loss(cells, vectors)[2]
        diverged = not isfinite(loss) or loss > initial_loss
        log.append((epoch, rate, len(cells), None if diverged else loss, diverged))
        if diverged:
            break
        best = min(best, (loss, epoch, dict(vectors)))
    return [(*row, row[0] == best[1]) for row in log], best[2]


def compute_expected_search(tables, rates):
    return run_sequential_search(
        brute_force.load_ratings(tables), tables.vectors(), rates
    )


def search(spark, tables, output_dir, rates):
    inputs = load_rating_log(spark, tables.folder), load_stored_model(
        spark, tables.folder
    )
    return search_rates(*inputs, str(output_dir), rates)


@pytest.mark.parametrize("once_visible", [False, True])
def test_search_resumes_after_crash_without_losing_committed_epochs(
    spark, built, tmp_path, once_visible
):
    rates = [0.0002, 0.002]
    with crash_at_commit(3, once_visible), pytest.raises(SimulatedCrash):
        search(spark, built, tmp_path, rates)
    log, best_vectors = compute_expected_search(built, rates[: 1 + once_visible])
    assert_same_rows(read_log(spark, str(tmp_path)), log)
    assert_same_vectors(
        collect_vectors(load_best_model(spark, str(tmp_path)).vectors()), best_vectors
    )

    assert_same_rows(
        search(spark, built, tmp_path, rates), compute_expected_search(built, rates)[0]
    )
    with pytest.raises(ValueError, match="other settings"):
        search(spark, built, tmp_path, [0.5])


@pytest.mark.parametrize(
    "entry, rates",
    [(0.0, [0.1, 0.2]), (1.0, [0.9, 0.1]), (1.0, [0.2, 0.45, 1e200])],
    ids=["ties go to the start", "finite but worse", "best before the last"],
)
def test_single_cell_search_matches_reference(spark, tmp_path, entry, rates):
    cells = [(1, 1, 2.0)]
    vectors = {(side, 1): np.array([entry]) for side in ("item", "user")}
    model = FactorModel(
        *(make_factors_df(spark, side, {1: [entry]}) for side, _ in vectors), 1
    )
    log, best_vectors = run_sequential_search(cells, vectors, rates)
    assert_same_rows(
        search_rates(make_ratings_df(spark, cells), model, str(tmp_path), rates), log
    )
    assert_same_vectors(
        collect_vectors(load_best_model(spark, str(tmp_path)).vectors()), best_vectors
    )


def test_cli_search_resumes_only_with_same_input_cells(spark, tmp_path):
    ratings = make_low_rank_ratings(0.3)
    output_dir = f"{tmp_path}/search"
    lines = [",".join(map(str, row)) for row in ratings]
    full_input = write_text_files(tmp_path / "all", lines)
    partial_input = write_text_files(tmp_path / "few", lines[:50])
    options = "--rank 3 --first-rate 0.001 --growth 1000 --max-epochs 3".split()

    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        main(["rate-search", full_input, output_dir, *options], spark)
    with pytest.raises(ValueError, match="cells, not"):
        main(["rate-search", partial_input, output_dir, *options], spark)
    main(["rate-search", full_input, output_dir, *options], spark)

    initial_model = FactorModel.from_vectors(
        init_factors(make_ratings_df(spark, ratings), 3), 3
    )
    log, best_vectors = run_sequential_search(
        ratings, collect_vectors(initial_model.vectors()), [0.001, 1.0, 1000.0]
    )
    assert_same_rows(read_log(spark, output_dir), log)
    assert_same_vectors(
        collect_vectors(load_best_model(spark, output_dir).vectors()),
        best_vectors,
        1e-8,
    )
