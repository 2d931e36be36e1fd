"""Small test datasets for the standard tables. All data, including corrupt lines, is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from rankmargin.sources.tables import SCHEMAS

MAX_ID = 2**63 - 1

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

BAD_RATING_LINES = {
    "": "blank",
    " \t": "blank",
    "1,2": "bad_fields",
    "1,2,3,": "bad_fields",
    "1;2;3": "bad_fields",
    "1,2,3" * 9000: "bad_fields",
    "movie,user,rating": "bad_id",
    '"1","2","3"': "bad_id",
    "0,2,3": "bad_id",
    "+1,2,3": "bad_id",
    "1.0,2,3": "bad_id",
    "1,\xa02,3": "bad_id",
    f"1,{MAX_ID + 1},3": "bad_id",
    "1,2,": "bad_rating",
    "1,2,NaN": "bad_rating",
    "1,2,1e999": "bad_rating",
    "1,2,4f": "bad_rating",
    "1,2,４": "bad_rating",
    "1,2,3 ": "bad_rating",
    "1,2," + "9" * 40_000 + "x": "bad_rating",
}

BAD_POINT_LINES = {
    "": "blank",
    "x1 x2 label": "not_numbers",
    "1  2 1": "not_numbers",
    "1 2 1 ": "not_numbers",
    "1\t2\t1": "not_numbers",
    "nan 2 1": "not_numbers",
    "1 2 −1": "not_numbers",
    "0.5 " * 20_000 + "?": "not_numbers",
    "1e999 2 1": "not_finite",
    "-1": "no_features",
    "1 2 0": "bad_label",
}


class Tables:
    """A directory of the standard Parquet tables, exposed as DuckDB views."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._db = duckdb.connect()
        for name in SCHEMAS:
            self._db.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")

    def arrow(self, sql: str) -> pa.Table:
        return pa.table(self._db.sql(sql))

    def frame(self, sql: str) -> pd.DataFrame:
        return self._db.sql(sql).df()

    def rows(self, sql: str) -> list[tuple]:
        return self._db.sql(sql).fetchall()

    def vectors(self) -> dict[tuple[str, int], np.ndarray]:
        """Return the stored factor vectors, keyed by side and id."""
        return {
            (side, key): np.array(factors)
            for side in ("item", "user")
            for key, factors in self.rows(f"FROM {side}_factors")
        }


def write_tables(folder: Path, **rows: list[tuple]) -> Tables:
    """Write every standard table to Parquet. Tables without supplied rows are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (field, _ARROW_TYPES[dtype])
                for field, dtype in map(str.split, ddl.split(", "))
            ]
        )
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return Tables(folder)


def write_edge_case_tables(folder: Path) -> Tables:
    """Write tables with hot keys, duplicates, ties, nulls, non-finite values and extreme int64 ids."""
    rng = np.random.default_rng(7)
    return write_tables(
        folder, **_generate_rating_tables(rng), **_generate_point_tables(rng)
    )


def _quantize(values: np.ndarray) -> list:
    """Round to multiples of 1/64, so dot products are exact and ties match across engines."""
    return (np.rint(np.asarray(values) * 64) / 64).tolist()


def _random_timestamp(rng: np.random.Generator, first_day: int = 0) -> datetime:
    seconds = int(rng.integers(first_day * 86_400, 365 * 86_400))
    return datetime(2025, 1, 1) + timedelta(
        seconds=seconds, microseconds=seconds % 999_983
    )


def _generate_rating_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    items = [7, MAX_ID, -MAX_ID, -3, 0, *range(10, 120, 2)]
    users = [7, -MAX_ID - 1, MAX_ID, MAX_ID - 1, -5, *range(11, 200, 3)]
    true_factors = 0.4 + 0.18 * rng.standard_normal((len(items) + len(users), 20))
    ratings = []
    for index in range(1800):
        item = 0 if index % 6 == 0 else rng.integers(len(items))
        user = 0 if index % 6 == 1 else rng.integers(len(users))
        rating = (
            np.rint(
                2
                * (
                    true_factors[item] @ true_factors[len(items) + user]
                    + rng.normal(0, 0.2)
                )
            )
            / 2
        )
        rated_at = _random_timestamp(rng, 60 if index % 2 else 270)
        loaded_at = min(
            rated_at + timedelta(days=40 * (index % 29 == 0)), datetime(2025, 12, 31)
        )
        ratings.append(
            (index, items[item], users[user], float(rating), rated_at, loaded_at)
        )
    # This local time does not exist in the test time zone because of daylight saving time.
    dst_gap = datetime(2025, 3, 9, 2, 30)
    edge_cases = [
        (None, 7, 3.0),
        (7, None, 3.0),
        (7, 11, None),
        (7, 11, nan),
        (7, 11, inf),
        (7, 11, -inf),
    ]
    edge_cases += [
        (900, 901, 2.0),
        (900, 901, -2.0),
        (902, 14, -1.0),
        (10, 903, 0.0),
        (12, 904, 4.0),
    ]
    ratings += [
        (5000 + i, *row, dst_gap, datetime(2025, 4, 1))
        for i, row in enumerate(edge_cases)
    ]
    ratings += [
        (6000, 14, 17, 4.0, None, dst_gap),
        (6001, 905, 906, 3.0, dst_gap, datetime(2025, 12, 1)),
    ]
    ratings += ratings[::37] + [ratings[5]] * 6

    factors = _quantize(true_factors + 0.15 * rng.standard_normal(true_factors.shape))
    factors[6] = factors[len(items) + 6] = [0.0] * 20
    factors[8], factors[9] = factors[7], [2 * value for value in factors[7]]
    factors[len(items) + 8 : len(items) + 22] = [factors[len(items) + 7]] * 14

    delays = [timedelta(0), timedelta(hours=168), timedelta(hours=168, microseconds=1)]
    delays += [timedelta(seconds=-1), timedelta(days=3, microseconds=999_999)]
    requests = [
        (index, item, user, rated_at - delays[index % 5])
        for index, (_, item, user, _, rated_at, _) in enumerate(
            ratings[:300] + ratings[1800:1811]
        )
    ]
    vectors = [
        None,
        [],
        [1.0] * 19,
        [1.0] * 21,
        [nan] * 20,
        [None] + [1.0] * 19,
        [1.0] * 19 + [inf],
    ]
    vectors += _quantize(rng.random((50, 20)))
    update_times = [_random_timestamp(rng, 300) for _ in range(8)] + [requests[1][3]]
    updates = [
        (
            index,
            [7, 7, 904, 907, *users[1:7]][index % 10],
            vector,
            update_times[index * index % 9],
        )
        for index, vector in enumerate(vectors)
    ]
    lines = [
        f"{abs(i) % 997 + 1},{abs(u) % 991 + 1},{r:g}"
        for _, i, u, r, _, _ in ratings[2:1800:3]
    ]
    lines += [
        " 007 ,\t8, +4. ",
        "3,4,.5",
        "3,4,-0.5",
        "5,6,2e0",
        "998,999,-1",
        f"{MAX_ID},1,3",
    ]
    return {
        "ratings": ratings,
        "item_factors": [*zip(items[:-3], factors), (950, factors[1])],
        "user_factors": [*zip(users[:-4], factors[len(items) :]), (951, factors[2])],
        "prediction_requests": requests + requests[::11],
        "factor_updates": updates + updates[::5],
        "rating_lines": _assign_lines_to_files(lines + lines[:5], BAD_RATING_LINES),
    }


def _generate_point_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    true_weights = rng.standard_normal(16) / 2
    start_times = [datetime(2025, month, 1) for month in (2, 6, 6, 10, 10)]
    points = []
    for index, features in enumerate(_quantize(rng.standard_normal((620, 16)))):
        label = 1.0 if true_weights @ features + rng.normal(-0.5, 1) > 0 else -1.0
        shard = [4, 4, 4, -7, MAX_ID, 11, 12][index % 7]
        points.append((index, shard, features, label, _random_timestamp(rng)))
    valid = points[0][2]
    edge_cases = [
        (None, 1.0),
        ([], 1.0),
        (valid[1:], 1.0),
        (valid * 9, -1.0),
        ([None, *valid[1:]], 1.0),
    ]
    edge_cases += [
        ([nan] * 16, 1.0),
        ([*valid[1:], -inf], None),
        (valid, 0.0),
        (valid, nan),
        (valid, 2.0),
    ]
    edge_cases += [
        (valid, None),
        ([0.0] * 16, None),
        ([0.0] * 16, 1.0),
        ([0.0] * 16, -1.0),
    ]
    edge_cases += [(valid, 1.0), (valid, -1.0)]
    points += [
        (1000 + i, 11, *row, start_times[i % 5]) for i, row in enumerate(edge_cases)
    ]
    points += [(2000, 19, points[1][2], 1.0, None)]
    points += points[::30] + [points[3]] * 25

    weights = _quantize(true_weights + rng.standard_normal((5, 16)) / 3)
    models = [
        (i + 1, weights[i], [-0.5, 0.0][i % 2 == 0], 10.0**-i, start_times[i])
        for i in range(5)
    ]
    models += [
        (6, [0.0] * 16, 1.0, 1.0, start_times[0]),
        (7, [500 * w for w in weights[0]], 9.0, 1.0, start_times[0]),
    ]
    models += [
        (8, [1.0, -2.0], 0.5, 1.0, datetime(2025, 12, 1)),
        (9, [1.0, 0.0], 0.0, 1.0, start_times[0]),
    ]
    z = _quantize([*true_weights / 2, -0.25])
    blocks = [
        (4, 1.0),
        (4, -1.0),
        (-7, 1.0),
        (MAX_ID, -1.0),
        (11, 1.0),
        (19, 1.0),
        (99, -1.0),
    ]
    states = [
        (*block, *_quantize(rng.standard_normal((2, 17)) / 3), z) for block in blocks
    ]

    labels = np.repeat([1, -1], [60, 90])
    features_2d = (
        rng.standard_normal((150, 2)) * 0.7 + np.outer(labels, [1.5, -1]) + [0.5, 0]
    )
    lines = [
        f"{x1:.4f} {x2:.4f} {label}" for (x1, x2), label in zip(features_2d, labels)
    ]
    lines += [
        "-0.0 0.25 -1e0",
        "-1e-300 +.5 -1.0",
        "3 1",
        "1 2 3 -1",
        "0.5 " * 20_000 + "1",
    ]

    centers = rng.standard_normal((3, 64)) / 10
    embeddings = [
        (i, (centers[i % 3] + rng.standard_normal(64) / 8).tolist(), [0, -2, 9][i % 3])
        for i in range(90)
    ]
    embeddings += [
        (90, None, 5),
        (91, [nan] * 64, 0),
        (92, [1.0] * 63, 0),
        (93, [0.5] * 64, None),
    ]
    return {
        "points": points,
        "svm_models": models,
        "block_states": states,
        "point_lines": _assign_lines_to_files(lines + lines[:4], BAD_POINT_LINES),
        "embeddings": embeddings + [(94, embeddings[0][1], 3)],
    }


def _assign_lines_to_files(
    good_lines: list[str], bad_lines: dict[str, str]
) -> list[tuple]:
    file_lines = [
        (f"part {index % 3}.txt", line) for index, line in enumerate(good_lines)
    ]
    file_lines += [
        (["part 0.txt", "Part 0.txt"][index % 2], line)
        for index, line in enumerate(bad_lines)
    ]
    return [(index, *row) for index, row in enumerate(file_lines)]
