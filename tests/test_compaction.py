"""Tests for k-core filtering of a rating matrix and its compacted output files."""

from itertools import product

from rankmargin.__main__ import main
from rankmargin.jobs.compaction import read_compacted, write_compacted
from rankmargin.operators.factorization import core
from rankmargin.plans import joins, sizing
from tests.support.compare import assert_same_rows
from tests.support.frames import make_ratings_df
from tests.support.tables import MAX_ID

ITEMS = [-MAX_ID - 1, 0, 9, 10, MAX_ID]
USERS = [-7, 0, 2, 10, 11, 100]
VALUES = [0.1 + 0.2, -1.5, 1e-300, 1e300, 1 / 3, 5.0]


def read_cell_lines(folder):
    return sorted(
        line
        for file in folder.glob("cells/part-*")
        for line in file.read_text().split()
    )


def test_compaction_preserves_exact_ratings_and_is_idempotent(spark, tmp_path):
    indices = list(product(range(5), range(6)))
    cells = [(ITEMS[i], USERS[u], VALUES[u]) for i, u in indices]
    # One of this user's five cells sums to zero, leaving too few to stay in the k-core.
    sparse_user_ratings = [*((item, 50, 2.0) for item in ITEMS), (9, 50, -2.0)]

    shape_df = write_compacted(
        make_ratings_df(spark, cells + sparse_user_ratings), f"{tmp_path}/once"
    )
    main(["compact", f"{tmp_path}/once/cells", f"{tmp_path}/twice"], spark)

    assert_same_rows(shape_df, [(5, 6)])
    expected = [(ITEMS[i], USERS[u], i + 1, u + 1, VALUES[u]) for i, u in indices]
    assert_same_rows(read_compacted(spark, f"{tmp_path}/once"), expected, tolerance=0)
    assert read_cell_lines(tmp_path / "once")[:2] == [
        "1,1,0.30000000000000004",
        "1,2,-1.5",
    ]
    assert read_cell_lines(tmp_path / "twice") == read_cell_lines(tmp_path / "once")


def test_k_core_iteratively_prunes_chain_with_skewed_items(
    spark, fine_grained, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 7)
    monkeypatch.setattr(core, "ROUNDS_PER_TABLE", 3)
    core_cells = [(item, user, 1.0) for item in (1, 2) for user in range(1, 31)]
    chain_cells = [
        (item, item + offset, 1.0) for item in range(30, 34) for offset in (0, 1)
    ]
    result = core.compute_k_core(
        make_ratings_df(spark, core_cells + chain_cells), least_cells=2
    )
    assert_same_rows(
        result.cells, [(item, user, item, user, 1.0) for item, user, _ in core_cells]
    )
    assert_same_rows(
        result.maps["user"].rows, [(user, user, 2) for user in range(1, 31)]
    )


def test_compaction_handles_empty_k_core(spark, tmp_path):
    cells = [
        (item, user, 1.0) for item, user in product(range(5), repeat=2) if item or user
    ]
    assert_same_rows(
        write_compacted(make_ratings_df(spark, cells), str(tmp_path)), [(0, 0)]
    )
    assert read_compacted(spark, str(tmp_path)).collect() == []
