"""Tests for rating and point text readers and factor export. Malformed lines are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PySparkException

from rankmargin.sources import factor_files
from rankmargin.sources.point_files import load_points, read_labeled_points
from rankmargin.sources.rating_files import load_ratings, read_ratings
from tests.support.compare import assert_same_rows
from tests.support.frames import make_factors_df, write_text_files
from tests.support.tables import BAD_POINT_LINES, BAD_RATING_LINES, MAX_ID

GOOD_RATINGS = {
    "1,2,3.5": (1, 2, 3.5),
    " 007 ,\t8, +4. ": (7, 8, 4.0),
    f"{MAX_ID},{'0' * 30}1,-.5e1": (MAX_ID, 1, -5.0),
}
GOOD_POINTS = {
    "1.5 -2 1": ([1.5, -2.0], 1.0),
    "3 -1e0": ([3.0], -1.0),
    ".5 2. +1.0": ([0.5, 2.0], 1.0),
}


def test_every_rating_line_is_loaded_or_quarantined(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", [*GOOD_RATINGS, *BAD_RATING_LINES, *GOOD_RATINGS]
    )
    accepted, quarantined = load_ratings(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(accepted, [*GOOD_RATINGS.values()] * 2)
    assert_same_rows(quarantined.select("line", "reason"), BAD_RATING_LINES.items())
    assert {row.file_name for row in quarantined.collect()} == {"0.txt", "1.txt"}


def test_every_point_line_is_loaded_or_quarantined(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "in", [*GOOD_POINTS, *BAD_POINT_LINES])
    accepted, quarantined = load_points(spark, input_dir, f"{tmp_path}/any")
    assert_same_rows(
        accepted, [(x, len(x), label) for x, label in GOOD_POINTS.values()]
    )
    assert_same_rows(quarantined.select("line", "reason"), BAD_POINT_LINES.items())

    result_2d = load_points(spark, input_dir, f"{tmp_path}/plane", n_features=2)
    assert_same_rows(
        result_2d.quarantined.filter("reason = 'wrong_width'").select("line"),
        [("3 -1e0",)],
    )


def test_existing_output_is_not_overwritten(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "in", GOOD_RATINGS)
    with pytest.raises(AnalysisException, match="already exists"):
        load_ratings(spark, input_dir, input_dir)


def test_strict_readers_accept_custom_separators_and_crlf(spark, tmp_path):
    ratings_dir = write_text_files(tmp_path / "ratings", ["1|2|3.5\r", "2|2|0\r"])
    assert_same_rows(
        read_ratings(spark, ratings_dir, sep="|"), [(1, 2, 3.5), (2, 2, 0.0)]
    )
    points = read_labeled_points(
        spark, write_text_files(tmp_path / "points", ["1\t2\t-1"] * 2), sep="\t"
    )
    assert_same_rows(points.distinct().drop("point_id"), [([1.0, 2.0], -1.0)])


@pytest.mark.parametrize(
    "read, lines",
    [
        (read_ratings, ["1,2,3", "movie,user,rating"]),
        (read_labeled_points, ["1 2 1", "1 2 0"]),
    ],
)
def test_strict_readers_include_malformed_line_in_error(spark, tmp_path, read, lines):
    with pytest.raises(PySparkException, match=f"in 1.txt: {lines[1]}"):
        read(spark, write_text_files(tmp_path / "in", lines)).count()


@pytest.mark.parametrize("columns_per_piece", [4, 5, 1000])
def test_exported_part_files_concatenate_to_one_line_per_factor(
    spark, tmp_path, fine_grained, monkeypatch, columns_per_piece
):
    monkeypatch.setattr(factor_files, "COLUMNS_PER_PIECE", columns_per_piece)
    ids = [-4, 2, 9, 10, 11, 100, 101, 1000, 1001, 2000, 10**12, MAX_ID]
    values = np.random.default_rng(0).standard_normal((12, 11)) * np.geomspace(
        1e-300, 1e300, 11
    )
    factors = make_factors_df(spark, "user", dict(zip(ids[::-1], values[::-1])))

    factor_files.write_factors(factors, str(tmp_path), "factor_major")

    text = "".join(
        part_file.read_text()
        for part_file in sorted(tmp_path.glob("matrix/*/*/part-*"))
    )
    np.testing.assert_array_equal(
        np.loadtxt(text.splitlines(), delimiter=","), values.T
    )
    expected = [
        (k + 1, i + 1, ids[i], float(value)) for (i, k), value in np.ndenumerate(values)
    ]
    assert_same_rows(
        factor_files.read_factor_matrix(spark, str(tmp_path)), expected, tolerance=0
    )
