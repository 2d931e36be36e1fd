"""A toxicity classifier: a small recurrent network, trained on a sample and run on full texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.kernels.arrays import to_vector
from rankmargin.llm.corpus import (
    Batches,
    binary_labels,
    slice_by_bytes,
    map_batches,
    sanitize_text,
    select_texts,
    limit_arrow_batch_size,
)
from rankmargin.llm.recurrent import (
    Adam,
    Architecture,
    Sequences,
    Weights,
    loss_gradients,
    sigmoid,
    scatter_add_rows,
    text_logits,
)
from rankmargin.llm.word_features import (
    Features,
    HashedFeatures,
    Vocabulary,
    build_vocabulary,
    tokenize,
)
from rankmargin.plans.frames import isin_numbers
from rankmargin.plans.workspace import checkpoint

HASH_BITS = 14


@dataclass(frozen=True)
class Training:
    """Sampling limits and training hyperparameters.

    The sample contains whole texts, capped per label at ``sample_docs`` and ``sample_bytes``.
    Hashed embeddings are randomly initialized and use a low learning rate to avoid overfitting.
    """

    sample_docs: int = 3000
    sample_bytes: int = 6 * 2**20
    common_words: int = 256
    most_signs: int = 2048
    steps: int = 120
    texts_per_label: int = 8
    learning_rate: float = 0.05
    embedding_rate: float = 0.005
    hashed_rate: float = 0.0005
    hashed_spread: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    shape: Architecture
    vocabulary: Vocabulary
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(text_logits(self.weights, self.shape, self.embed(texts)[0]))

    def embed(self, texts: pa.Array) -> tuple[Sequences, Features, HashedFeatures]:
        """Tokenize the texts and compute one vector per distinct word.

        A word's vector is the mean of its features' hashed embeddings plus the sum of their
        vocabulary embeddings, passed through tanh.
        """
        tokens = tokenize(texts)
        features = self.vocabulary.features(tokens)
        hashed = tokens.hashed_features(HASH_BITS)
        embeddings = self.weights["embeddings"][features.rows]
        sums = scatter_add_rows(embeddings, features.owners(), len(features.counts) + 1)
        sums[:-1] += hashed.means(self.weights["hashed"])
        return Sequences(np.tanh(sums), tokens.words, tokens.counts), features, hashed


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: Training = Training(),
    arch: Architecture = Architecture(),
) -> ToxicityModel:
    """Train on the documents that have a ``label`` (see ``binary_labels``), where 1 means toxic.

    Documents are sampled by id hash, so the model does not depend on partitioning, and duplicate
    ids count once. Unless both labels are present, every text gets the same score: near 1 if all
    examples are toxic and near 0 otherwise.
    """
    sample = _collect_training_sample(docs, labels, config)
    model = train(
        sample["text"].combine_chunks(), to_vector(sample["label"]), config, arch
    )
    # Arrow would otherwise keep the sample's memory for the rest of a long job.
    del sample
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``score`` (0 to 1) of its most toxic passage.

    Null texts are scored as empty, null ids are passed through, and other columns are ignored. An
    empty input returns no rows. Each text must fit in a worker's memory. No shuffle is needed.
    """

    def score_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches):
            yield {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}

    return map_batches(select_texts(docs), score_batches, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below the threshold, with all columns and regardless of id."""
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.score(chunk) for chunk in _slice_texts(texts)]
        return pa.array(np.concatenate(scores))

    # Mark the UDF nondeterministic so Spark does not push this expensive filter below a
    # repartition that is meant to parallelize it.
    return docs.filter(score.asNondeterministic()(sanitize_text("text")) < threshold)


def train(
    texts: pa.Array, labels: np.ndarray, config: Training, arch: Architecture
) -> ToxicityModel:
    """Train the model with Adam on class-balanced mini-batches.

    Embeddings are initialized from their features' log-count ratios (Wang and Manning, 2012).
    Otherwise attention takes thousands of steps to find the few informative words in a long text.
    """
    rng = np.random.default_rng(config.seed)
    weights = arch.initial_weights(rng)
    # Use a separate generator so the size of this table does not affect batch sampling.
    noise = rng.spawn(1)[0].standard_normal((arch.inputs, 2**HASH_BITS))
    weights["hashed"] = config.hashed_spread * noise
    rows_by_label = [np.flatnonzero(labels == value) for value in (0, 1)]
    if not all(map(len, rows_by_label)):
        weights["heads"][:], weights["bias"][:] = 0, 10 if labels.any() else -10
        weights["embeddings"] = np.zeros((0, arch.inputs), np.float32)
        return ToxicityModel(arch, Vocabulary(np.zeros(0, np.uint64)), weights)

    token_chunks = [tokenize(chunk) for chunk in _slice_texts(texts)]
    vocab_limits = config.common_words, config.most_signs
    vocabulary, ratios = build_vocabulary(token_chunks, labels, *vocab_limits)
    scales = (ratios / max(1, ratios.max(initial=0))) ** 3
    weights["embeddings"] = np.outer(scales, np.linspace(0.1, 1, arch.inputs)).astype(
        np.float32
    )
    learning_rates = dict.fromkeys(weights, config.learning_rate)
    learning_rates |= {
        "embeddings": config.embedding_rate,
        "hashed": config.hashed_rate,
    }
    model = ToxicityModel(arch, vocabulary, weights)
    optimizer = Adam(weights)
    for step in range(config.steps):
        batch = np.concatenate(
            [rng.choice(rows, config.texts_per_label) for rows in rows_by_label]
        )
        sequences, features, hashed = model.embed(texts.take(batch))
        gradients, d_vectors = loss_gradients(weights, arch, sequences, labels[batch])
        d_sums = d_vectors * (1 - sequences.vectors**2)
        gradients["embeddings"] = scatter_add_rows(
            d_sums[features.owners()], features.rows, len(ratios)
        )
        gradients["hashed"] = hashed.gradient(d_sums[:-1], 2**HASH_BITS)
        lr_decay = min(1, 2 * (1 - step / config.steps))
        optimizer.step(
            gradients, {name: lr_decay * rate for name, rate in learning_rates.items()}
        )
    return model


def _slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        batch["text"] for batch in slice_by_bytes([pa.record_batch({"text": texts})])
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, config: Training
) -> pa.Table:
    texts = select_texts(docs)
    matched_labels = binary_labels(labels).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    clean, toxic = (
        matched_labels.filter(F.col("label") == label)
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(config.sample_docs)
        for label in (0, 1)
    )
    candidates = checkpoint(
        texts.filter(F.octet_length("text") <= config.sample_bytes)
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .groupBy("label", "draw", "doc_id")
        .agg(F.max("text").alias("text"))
    )
    remaining_bytes = [config.sample_bytes] * 2
    sampled_ids = []
    sizes = candidates.withColumn("text", F.octet_length("text")).collect()
    for label, _, doc_id, size in sorted(sizes):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            sampled_ids.append(doc_id)
    return (
        candidates.filter(isin_numbers("doc_id", sampled_ids))
        .toArrow()
        .sort_by("doc_id")
    )
