"""Tests for each corpus pipeline stage, and for all queries on empty tables."""

import re
import zlib
from base64 import b64encode
from collections import Counter
from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from rankmargin.llm import queries, warc
from rankmargin.llm.tables import read_table
from rankmargin.plans import sizing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_dataset_dir,
    read_dataset_rows,
    generate_text,
    encode_texts,
    write_corpus,
)
from tests.support.compare import assert_same_rows
from tests.support.shuffles import shuffle_meter


def test_each_stage_produces_expected_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "new_folder", lambda *_: str(tmp_path))
    source_df = read_table(spark, get_dataset_dir("sf0.01"), "documents")
    pieces = corpus_pipeline.run(spark, get_dataset_dir("sf0.01"))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    assert stage_dfs[-1].filter("n_chars <> length(text)").isEmpty()
    raw, non_toxic, line_deduped, doc_deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in (source_df, *stage_dfs)
    )

    labels = read_dataset_rows("sf0.01", "labels", "doc_id", "toxic")
    confusion = Counter((toxic, doc_id in non_toxic) for doc_id, toxic in labels)
    assert (
        confusion[1, False] > 5 * confusion[1, True]
        and confusion[0, True] > 30 * confusion[0, False]
    )
    assert non_toxic.items() <= raw.items() and line_deduped.keys() == non_toxic.keys()

    def get_max_line_frequency(texts):
        lines = (
            line for text in texts.values() for line in set(text.split("\n")) if line
        )
        return max(Counter(lines).values())

    assert (
        get_max_line_frequency(line_deduped) < 10 <= get_max_line_frequency(non_toxic)
    )
    assert (
        len(set(doc_deduped.values()))
        == len(doc_deduped)
        < len(set(line_deduped.values()))
    )
    assert doc_deduped.items() <= line_deduped.items() and len(doc_deduped) > 0.8 * len(
        line_deduped
    )

    benchmark_items = [
        item for (item,) in read_dataset_rows("sf0.01", "benchmark", "text")
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in doc_deduped.items()
        if any(item in text for item in benchmark_items)
    }
    assert (
        contaminated_ids
        and decontaminated.keys() == doc_deduped.keys() - contaminated_ids
    )

    token_counts = {
        doc_id: len(ids) + 1
        for doc_id, ids in zip(decontaminated, encode_texts(decontaminated.values()))
    }
    assert dict(pieces.groupBy("doc_id").sum("length").collect()) == token_counts


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (9, "ONE"), (None, "no id")]
    labels = [(None, 1, 1), (3, None, None)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(None, None)]
    )
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    assert packed_ids == {0, 3, 4, 5, 6, None}


def test_stages_preserve_extra_columns_duplicate_rows_and_large_texts(spark, tmp_path):
    long_text = generate_text(Random(0), 2000) * 300
    rows = [(1, None), (2, long_text), (3, "twice"), (3, "twice"), (None, "no id")]
    extra_columns = [
        "n_lines",
        "n_dropped",
        "`a.b`",
        "address",
        "mail",
        "home",
        "part",
        "groups",
    ]
    docs = make_docs_df(spark, rows).selectExpr(
        "*", *(f"'x' AS {name}" for name in extra_columns)
    )
    data_dir = write_corpus(
        tmp_path, benchmark=[(1, "nothing like this is in any of them")]
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs, data_dir)
        assert filtered_df.dtypes == docs.dtypes
        assert_same_rows(filtered_df, docs.collect())
    texts = dict(rows)
    token_counts = [
        (doc_id, len(ids) + 1)
        for doc_id, ids in zip(texts, encode_texts(texts.values()))
    ]
    assert_same_rows(
        pack_stage(spark, docs, data_dir).groupBy("doc_id").sum("length"), token_counts
    )


def test_texts_are_shuffled_at_most_twice_without_broadcast(
    spark, tmp_path, fine_grained, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    # Skip the repartition before scoring, which only applies to tables too small to be split.
    monkeypatch.setattr(corpus_pipeline, "over_all_cores", lambda docs: docs)
    texts = [b64encode(Random(seed).randbytes(6000)).decode() for seed in range(400)]
    data_dir = write_corpus(
        tmp_path, documents=enumerate(re.sub("[+/]", "x", t) for t in texts)
    )
    with shuffle_meter(spark) as shuffle_metrics:
        pieces = corpus_pipeline.run(spark, data_dir)
    assert pieces.select("doc_id").distinct().count() == 400
    assert shuffle_metrics["bytes"] < 2.5 * sum(map(len, texts))


@pytest.mark.parametrize(
    "query, task",
    [
        (queries.quality_scores, queries.QUALITY_TASK),
        (queries.toxicity_scores, queries.TOXICITY_TASK),
    ],
)
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, query, task):
    labels = []
    for doc_id, *doc_labels in read_dataset_rows(
        "sf0.001", "labels", "doc_id", "quality", "toxic"
    ):
        is_held_out = (
            zlib.crc32(str(doc_id).encode()) % task.folds == task.held_out_fold
        )
        labels.append((doc_id, *(label ^ is_held_out for label in doc_labels)))
    documents = read_dataset_rows("sf0.001", "documents", "doc_id", "text")
    flipped_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    assert_same_rows(
        query(spark, flipped_dir), query(spark, get_dataset_dir("sf0.001")).collect()
    )


def test_stages_tolerate_invalid_utf8(spark, tmp_path):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF0AC3') AS text, 4L AS n_chars")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, write_corpus(tmp_path)).checkpoint()
    assert docs.first().doc_tokens == len(*encode_texts(["a�\n�"])) + 1


def test_readme_example_runs(spark, tmp_path, capsys):
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    example = re.search(r"## Preparing text.*?```python\n(.*?)```", readme, re.DOTALL)[
        1
    ]
    data_dir = get_dataset_dir("sf0.001")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{tmp_path}/crawl")
    example = example.replace("crawl/", f"{tmp_path}/crawl")
    exec(
        example.replace("benchmark/", f"{data_dir}/benchmark.parquet"), {"spark": spark}
    )
    assert len(re.findall(r"\| +20[0-4][0-9]\|", capsys.readouterr().out)) > 10


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.near_duplicate_classes,
        queries.archived_pages,
        queries.token_length_profile,
        queries.page_texts,
        queries.benchmark_contamination,
        queries.nearest_embeddings,
        queries.toxicity_scores,
        queries.packed_pieces,
        queries.deduplicated_lines,
        queries.tokenizer_alignment,
        queries.byte_bpe_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
