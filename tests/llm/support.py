"""Helpers for building small test corpora. All words, insults and pages are synthetic."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from rankmargin.llm.encoding import vocabulary_file
from rankmargin.llm.queries import VOCABULARY_FILE
from rankmargin.llm.tables import SCHEMAS
from rankmargin.plans.frames import create_local_df

SYLLABLES = "ba ke mi no ru sa te vi lo du gra ple sto wen chi é ün ño".split()
STOP_WORDS = "the of and to in a".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "one",
    "ΟΔΟΣ İstanbul ǅ ß ﬁ é ́x a b c\x1cd\x00e",
    "汉字没有空格。第二句！😀 ^ ^^ a^b <|endoftext|> it's 'twas 1984",
    "x" * 20_000,
]

# Generate batches of texts with many tokenizer split boundaries.
ADVERSARIAL_FRAGMENTS = [
    *"   \n\t\r\x00\x1c\x85\xa0\u2003\u3000▁'.1é汉😀\u0301",
    "s",
    "the",
    " A",
    "'ll",
]
ADVERSARIAL_TEXTS = st.lists(
    st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join), min_size=1
)

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "count repeated unwanted place size segment doc original dropped lines key number node root "
    "fingerprint leader tile label score statistics words item_id n_tokens payload content "
    "identity paragraphs id vector cell floor"
).split()


def generate_text(rng: Random, n_words: int, line_chance: float = 0.02) -> str:
    """Generate sentences of synthetic words mixed with frequent stop words."""
    parts = []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [1, 0.05, 0.1, line_chance])[
            0
        ]
        parts.append(
            (rng.choice(STOP_WORDS) if rng.random() < 0.35 else word) + separator
        )
    return "".join(parts).strip()


def perturb_text(rng: Random, text: str, n_replacements: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = "".join(rng.choices(SYLLABLES, k=4))
    return " ".join(words)


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(create_local_df(spark, rows, SCHEMAS["pages"]))


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, label int").withColumn(
        "text", F.lit("extra")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty; omitted trailing fields are null."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def get_dataset_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_dataset_rows(dataset: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_dataset_dir(dataset)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def encode_texts(
    texts: Iterable[str | None], vocabulary: str = VOCABULARY_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_file(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def evaluate_holdout(
    result_df: DataFrame,
    dataset: str,
    label_col: str,
    n_folds: int,
    held_out_fold: int,
    threshold: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Validate classifier output and return the holdout AUC, predictions and true labels."""
    rows = result_df.collect()
    labels = dict(read_dataset_rows(dataset, "labels", "doc_id", label_col))
    assert sorted(row[:1] for row in rows) == sorted(
        read_dataset_rows(dataset, "documents", "doc_id")
    )
    holdout_rows = []
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
        if held_out and doc_id in labels:
            holdout_rows.append((score, predicted, labels[doc_id]))
    scores, predicted, true_labels = np.array(holdout_rows).T
    margins = scores[true_labels == 1, None] - scores[true_labels == 0]
    return (np.sign(margins).mean() + 1) / 2, predicted, true_labels
