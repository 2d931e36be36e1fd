"""Tests for the jobs that train models from text files, and for their CLI."""

import json
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from rankmargin.__main__ import build_parser, main
from rankmargin.jobs.factorize_files import svd_error, train_dsgd, train_sgd
from rankmargin.jobs.svm_files import train_svm, train_svm_directly
from rankmargin.operators.factorization.factors import FactorModel
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_vectors
from tests.support.frames import make_low_rank_ratings, write_text_files

RATINGS = [*make_low_rank_ratings(kept=0.4), (1, 1, 2.0), (1, 1, 2.0), (63, 2, -1.0)]


@pytest.fixture
def rating_files(tmp_path):
    lines = ["movie,user,rating", *(",".join(map(str, row)) for row in RATINGS)]
    return write_text_files(tmp_path / "in", lines)


def read_text_matrix(folder):
    text = "".join(
        part_file.read_text() for part_file in sorted(folder.glob("matrix/*/*/part-*"))
    )
    return np.loadtxt(text.splitlines(), delimiter=",")


def test_dsgd_exported_matrices_match_final_loss(spark, rating_files, tmp_path):
    fit = train_dsgd(
        spark,
        rating_files,
        str(tmp_path),
        iterations=2,
        blocks=2,
        rank=3,
        dense_ids=True,
    )
    w = read_text_matrix(tmp_path / "W")
    h = read_text_matrix(tmp_path / "H")
    assert (w.shape, h.shape) == ((3, 63), (3, 40))
    sse = sum(
        (r - w[:, i - 1] @ h[:, u - 1]) ** 2
        for i, u, r in brute_force.aggregate_cells(RATINGS)
    )
    history = sorted(spark.read.parquet(f"{tmp_path}/history").collect())
    assert [row.iteration for row in history] == [0, 1, 2]
    assert history[-1].sse == fit.final_loss == pytest.approx(sse)
    assert (
        spark.read.parquet(f"{tmp_path}/ratings/outcome=quarantined").first().reason
        == "bad_id"
    )


def test_sgd_factor_tables_match_final_loss(spark, rating_files, tmp_path):
    train_sgd(spark, rating_files, str(tmp_path), rank=3, max_epochs=2)
    factor_dfs = (
        spark.read.parquet(f"{tmp_path}/{side}_factors") for side in ("item", "user")
    )
    cells = brute_force.aggregate_positive_cells(RATINGS)
    vectors = collect_vectors(FactorModel(*factor_dfs, 3).vectors())
    last_epoch_df = spark.read.parquet(f"{tmp_path}/history").filter("epoch = 2")
    assert_same_rows(
        last_epoch_df, [(2, len(cells), *brute_force.penalized_loss(cells, vectors))]
    )


def test_diverging_run_still_writes_history(spark, tmp_path, caplog):
    caplog.set_level("INFO", "rankmargin")
    input_dir = write_text_files(tmp_path / "in", ["1,1,1e30"])
    with pytest.raises(FloatingPointError, match="after iteration 2"):
        train_sgd(spark, input_dir, str(tmp_path), rank=2)
    (row,) = spark.read.parquet(f"{tmp_path}/history").collect()
    (line,) = (file.read_text() for file in tmp_path.glob("progress/*.json"))
    assert (
        row.epoch == 1
        and json.loads(line) == row.asDict()
        and line.strip() in caplog.messages
    )


def test_dense_ids_option_rejects_sparse_ids(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "in", ["1,1,3", f"2,{2**62},4"])
    with pytest.raises(ValueError, match=f"user ids run from 1 to {2**62}"):
        train_dsgd(spark, input_dir, str(tmp_path), dense_ids=True)


def test_svm_infers_feature_count_and_reports_mismatch(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", ["1 2 3 1", "0 1 0 -1", "5 1", "header"]
    )
    report = train_svm(spark, input_dir, f"{tmp_path}/a", max_iterations=1).first()
    assert (report.n_points, len(report.weights)) == (2, 3)
    with pytest.raises(ValueError, match="has 2 features; most have 3"):
        train_svm(spark, input_dir, f"{tmp_path}/b", n_features=2)


@pytest.mark.parametrize("width", [1, 7, 3000])
def test_direct_training_handles_any_feature_count_and_quarantines_invalid_lines(
    spark, tmp_path, width
):
    rng = np.random.default_rng(width)
    features = rng.standard_normal((30, width))
    labels = rng.choice([-1, 1], 30)
    valid = [" ".join(map(str, [*row, label])) for row, label in zip(features, labels)]
    # An equal number of lines have one extra feature; the smaller feature count wins the tie.
    too_wide = [f"0 {line}" for line in valid]
    malformed = ["", "x1 x2 label", f"{valid[0]}0"]
    input_dir = write_text_files(tmp_path / "in", [*too_wide, *malformed, *valid])

    (report,) = train_svm_directly(spark, input_dir, str(tmp_path)).collect()

    assert report[:4] == (width, 30, 30, 3)
    signed = labels[:, None] * np.c_[features, np.ones(30)]
    theta = [*report.weights, report.bias]
    assert report.objective == pytest.approx(
        brute_force.svm_objective(signed, np.array(theta))
    )
    projected = np.linalg.qr(signed.T).R.T
    optimum = brute_force.svm_objective(projected, brute_force.fit_svm(projected))
    assert report.objective <= 1.01 * optimum
    assert spark.read.parquet(f"{tmp_path}/model").first().weights == report.weights
    quarantined_df = spark.read.parquet(f"{tmp_path}/points/outcome=quarantined")
    expected = [
        ("blank", 0),
        ("not_numbers", 2),
        ("bad_label", width),
        ("wrong_width", width + 1),
    ]
    reasons_df = quarantined_df.select(
        "reason", "width_found", "width_expected"
    ).distinct()
    assert_same_rows(reasons_df, [(*row, width) for row in expected])


def test_input_without_valid_lines_is_quarantined_with_empty_report(spark, tmp_path):
    main(
        [
            "svm-direct",
            write_text_files(tmp_path / "in", ["header", ""]),
            str(tmp_path),
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/report").collect() == []
    assert spark.read.parquet(f"{tmp_path}/points/outcome=quarantined").count() == 2


def test_readme_example_runs(spark, tmp_path, monkeypatch, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = re.search(r"## As a library\s+```python\n(.*?)```", readme, re.DOTALL)[1]
    ratings_dir = write_text_files(
        tmp_path / "ratings", (",".join(map(str, row)) for row in RATINGS)
    )
    points_dir = write_text_files(tmp_path / "points", ["2 2 1", "-2 -2 -1"])
    monkeypatch.setattr(SparkSession.Builder, "getOrCreate", lambda _: spark)
    exec(
        example.replace("ratings/", ratings_dir).replace('"points/', f'"{points_dir}'),
        {},
    )
    assert capsys.readouterr().out.count("prediction") == 2


def test_svd_rejects_empty_input_and_invalid_rank(spark, rating_files, tmp_path):
    with pytest.raises(ValueError, match="63 x 40 matrix, not 40"):
        svd_error(spark, rating_files, f"{tmp_path}/a", rank=40)
    with pytest.raises(ValueError, match="no ratings"):
        svd_error(
            spark, write_text_files(tmp_path / "none", ["header"]), f"{tmp_path}/b"
        )


def test_svm_writes_model_history_and_decision_boundary(spark, built, tmp_path):
    lines = [line for (line,) in built.rows("SELECT line FROM point_lines")]
    report = train_svm(
        spark, write_text_files(tmp_path / "in", lines), str(tmp_path), max_iterations=3
    ).first()
    assert (
        report.n_points,
        report.n_blocks,
        report.iterations,
        report.converged,
    ) == (156, 10, 3, False)
    model = spark.read.parquet(f"{tmp_path}/model").first()
    assert (model.weights, model.bias) == (report.weights, report.bias)
    assert spark.read.parquet(f"{tmp_path}/history").dropna().count() == 3
    boundary = np.array(
        spark.read.parquet(f"{tmp_path}/decision_line").select("x1", "x2").collect()
    )
    np.testing.assert_allclose(
        boundary @ model.weights + model.bias, np.zeros(100), atol=1e-12
    )


def test_cli_runs_job(spark, rating_files, tmp_path, capsys):
    main(["svd", rating_files, str(tmp_path), "--rank", "3"], spark)
    dense = brute_force.DenseMatrix(RATINGS)
    expected = 63, 40, int((dense.values != 0).sum()), dense.squared_error(3)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), [expected])
    assert "n_cells" in capsys.readouterr().out


def test_cli_option_types_match_job_parameters():
    args = build_parser().parse_args(
        "dsgd in out --blocks 4 --decay 0.8 --dense-ids".split()
    )
    assert (
        args.blocks,
        args.decay,
        args.dense_ids,
        args.iterations,
    ) == (4, 0.8, True, None)
    assert build_parser().parse_args(["sgd", "in", "out"]).max_epochs == 5000
