"""Tests for the toxicity classifier against reference implementations and held-out labels."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rankmargin.llm import queries, recurrent, toxicity
from rankmargin.llm.words import GOLDEN_GAMMA, split_alphanumeric_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_docs_df,
    get_dataset_dir,
    evaluate_holdout,
    make_labels_df,
    generate_text,
)
from tests.support.compare import assert_same_rows

# Synthetic placeholders for insults: one stem with many suffixes.
INSULTS = [f"zorg{suffix}" for suffix in SYLLABLES]

SMALL_ARCHITECTURE = recurrent.Architecture(
    inputs=3, states=2, window=4, stride=3, passage=2
)
SHORT_TRAINING = toxicity.Training(steps=3, sample_docs=20, sample_bytes=8000)


def insert_insults(rng, text, insults=INSULTS):
    words = text.split()
    for position in rng.sample(range(len(words)), 2 + len(words) // 40):
        words[position] = rng.choice(insults)
    return " ".join(words)


def make_labelled_examples(count, seed):
    rng = Random(seed)
    texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(count)]
    texts[::4] = [insert_insults(rng, text) for text in texts[::4]]
    return texts, [int(i % 4 == 0) for i in range(count)]


@pytest.fixture(scope="module")
def model():
    texts, labels = make_labelled_examples(200, 0)
    configs = toxicity.Training(), recurrent.Architecture()
    return toxicity.train(pa.array(texts), np.array(labels), *configs)


@pytest.fixture
def small_network():
    rng = np.random.default_rng(0)
    shapes = {
        name: value.shape
        for name, value in SMALL_ARCHITECTURE.initial_weights(rng).items()
    }
    weights = {name: rng.standard_normal(shape) for name, shape in shapes.items()}
    vectors = np.vstack([rng.standard_normal((6, 3)), np.zeros(3)])
    counts = np.array([14, 0, 3, 7])
    return weights, recurrent.Sequences(
        vectors, rng.integers(6, size=counts.sum()), counts
    )


def reference_hidden_states(weights, direction, vectors):
    state = np.zeros(weights["recurrent"].shape[-1])
    for vector in vectors:
        input_proj = (
            vector @ weights["input"][:, direction]
            + weights["gate_bias"][:, direction, 0]
        )
        hidden_proj = state @ weights["recurrent"][:, direction]
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        yield state


def reference_logit(weights, vectors, words, arch=SMALL_ARCHITECTURE):
    window_sums = []
    for start in range(0, max(1, len(words) - arch.window + arch.stride), arch.stride):
        window = list(words[start : start + arch.window])
        padded = vectors[window + [-1] * (arch.window - len(window))]
        forward = (
            np.array(list(reference_hidden_states(weights, 0, padded)))
            @ weights["heads"][0]
        )
        backward = (
            np.array(list(reference_hidden_states(weights, 1, padded[::-1])))
            @ weights["heads"][1]
        )
        attention_logits, value = (forward + backward[::-1])[: len(window)].T
        attention = np.exp(8 * np.tanh(attention_logits / 8))
        window_sums.append([attention.sum(), attention @ value])
    passage_starts = range(max(1, len(window_sums) - arch.passage + 1))
    passages = [
        np.sum(window_sums[i : i + arch.passage], axis=0) for i in passage_starts
    ]
    null_weight = recurrent.NULL_ATTENTION_WEIGHT
    return (
        max(weighted / (mass + null_weight) for mass, weighted in passages)
        + weights["bias"][0]
    )


def test_logits_match_reference_implementation(small_network):
    weights, sequences = small_network
    words_per_text = np.split(sequences.words, np.cumsum(sequences.counts)[:-1])
    expected = [
        reference_logit(weights, sequences.vectors, words) for words in words_per_text
    ]
    np.testing.assert_allclose(
        recurrent.text_logits(weights, SMALL_ARCHITECTURE, sequences), expected
    )


def reference_word_vector(model, word):
    padded_word, keys = (
        f" {word} ".encode(),
        split_alphanumeric_words(pa.array([word])).hashes().tolist(),
    )
    for length in range(4, 9):
        ngrams = (
            padded_word[start : start + length]
            for start in range(len(padded_word) - length + 1)
        )
        keys += [int.from_bytes(ngram, "little") for ngram in ngrams]
    buckets = [
        key * int(GOLDEN_GAMMA) % 2**64 >> (64 - toxicity.HASH_BITS) for key in keys
    ]
    vocab_embeddings = dict(
        zip(model.vocabulary.keys.tolist(), model.weights["embeddings"])
    )
    hashed_embedding = model.weights["hashed"][:, buckets].mean(axis=1)
    return np.tanh(hashed_embedding + sum(vocab_embeddings.get(key, 0) for key in keys))


def test_scores_match_reference_and_every_word_has_an_embedding(model):
    texts = [*make_labelled_examples(6, 7)[0], "X, unheard-of Wörter", ""]
    expected = []
    for text in texts:
        vectors = [
            reference_word_vector(model, word)
            for word in re.findall(r"\w+", text.lower())
        ]
        assert all(vector.any() for vector in vectors)
        padded = np.array([*vectors, np.zeros(model.shape.inputs)])
        logit = reference_logit(model.weights, padded, range(len(vectors)), model.shape)
        expected.append(1 / (1 + np.exp(-logit)))
    np.testing.assert_allclose(model.score(pa.array(texts)), expected, rtol=1e-3)


def test_hashed_embedding_gradient_is_transpose_of_mean_pooling(model):
    hashed = model.embed(pa.array(make_labelled_examples(3, 8)[0]))[2]
    table = model.weights["hashed"]
    grad_means = np.random.default_rng(0).standard_normal(hashed.means(table).shape)
    grad_table = hashed.gradient(grad_means, table.shape[1])
    assert np.vdot(grad_table, table) == pytest.approx(
        np.vdot(grad_means, hashed.means(table))
    )


def test_gradients_match_finite_differences(small_network):
    (weights, sequences), labels = small_network, np.array([1, 0, 0, 1])
    gradients, grad_vectors = recurrent.loss_gradients(
        weights, SMALL_ARCHITECTURE, sequences, labels
    )

    def compute_perturbed_loss(values, idx, delta):
        values[idx] += delta
        logits = recurrent.text_logits(weights, SMALL_ARCHITECTURE, sequences)
        values[idx] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    pairs = [
        *zip(weights.values(), gradients.values()),
        (sequences.vectors, grad_vectors),
    ]
    for values, gradient in pairs:
        for idx in np.ndindex(values.shape):
            slope = (
                compute_perturbed_loss(values, idx, 1e-6)
                - compute_perturbed_loss(values, idx, -1e-6)
            ) / 2e-6
            assert gradient[idx] == pytest.approx(slope, abs=1e-7)


def test_generalizes_to_unseen_texts_and_word_forms(model):
    texts, labels = make_labelled_examples(80, 1)
    assert list(model.score(pa.array(texts)) >= 0.7) == list(labels)
    unseen_forms_text = insert_insults(Random(2), texts[1], ["ZORGISH!!", "zorgling,"])
    assert model.score(pa.array([unseen_forms_text])) >= 0.7


def test_learns_stem_from_several_forms_in_one_text():
    # A second synthetic stem simulates a language with a single toxic example.
    forms = [f"quux{suffix}" for suffix in SYLLABLES]
    (texts, labels), rng = make_labelled_examples(120, 6), Random(6)
    texts += [generate_text(rng, 100) for _ in range(120)]
    texts.append(f"{generate_text(rng, 100)} {' '.join(forms[:5])}")
    configs = toxicity.Training(), recurrent.Architecture()
    model = toxicity.train(
        pa.array(texts), np.array([*labels, *[0] * 120, 1]), *configs
    )
    clean = generate_text(rng, 100)
    scores = model.score(pa.array([clean, insert_insults(rng, clean, forms[5:])]))
    assert list(scores >= 0.7) == [False, True]


def test_detects_toxic_passage_anywhere_in_long_text(model):
    rng = Random(3)
    clean = generate_text(rng, 30_000)
    passage = insert_insults(rng, generate_text(rng, 200))
    texts = [
        clean,
        f"{passage} {clean}",
        f"{clean} {passage} {clean}",
        f"{clean} {passage}",
    ]
    assert list(model.score(pa.array(texts)) >= 0.7) == [False, True, True, True]


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    toxic_text = insert_insults(Random(4), generate_text(Random(4), 50))
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "the ba"), (3, "one")]
    docs = make_docs_df(spark, [*clean_rows, (None, toxic_text), (3, toxic_text)])
    scores = [row.score for row in toxicity.score_toxicity(docs, model).collect()]
    assert len(scores) == len(clean_rows) + 2 and all(
        0 <= score <= 1 for score in scores
    )
    filtered_df = toxicity.drop_toxic(docs, model, 0.7)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    texts, labels = make_labelled_examples(100, 5)
    docs = make_docs_df(spark, enumerate(texts))
    labels_df = make_labels_df(spark, enumerate(labels))
    monkeypatch.setattr(toxicity, "train", lambda x, y, *_: list(zip(x.tolist(), y)))
    sample = toxicity.fit_toxicity(docs, labels_df, SHORT_TRAINING)
    duplicated_dfs = docs.union(docs).repartition(5), labels_df.union(labels_df)
    assert toxicity.fit_toxicity(*duplicated_dfs, SHORT_TRAINING) == sample
    assert set(sample) < set(zip(texts, labels))
    for target_label in (0, 1):
        assert (
            6000
            < sum(len(text.encode()) for text, label in sample if label == target_label)
            <= 8000
        )


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_single_class_training_gives_constant_score(spark, labels, score):
    docs = make_docs_df(spark, [(1, "a"), (2, None)])
    model = toxicity.fit_toxicity(docs, make_labels_df(spark, labels))
    assert model.score(pa.array(["", "any text"])) == pytest.approx(score, abs=1e-3)


def test_trains_on_texts_without_words(spark):
    docs = make_docs_df(spark, [(1, "?"), (2, None)])
    labels_df = make_labels_df(spark, [(1, 0), (2, 1)])
    assert (
        0
        < toxicity.fit_toxicity(docs, labels_df, SHORT_TRAINING).score(
            pa.array(["any text"])
        )
        < 0.7
    )


def test_auc_precision_and_recall_on_held_out_documents(spark):
    result = queries.toxicity_scores(spark, get_dataset_dir("sf0.1"))
    auc, y_pred, y_true = evaluate_holdout(result, "sf0.1", "toxic", 3, 1, 0.7)
    precision = y_true[y_pred == 1].mean()
    recall = y_pred[y_true == 1].mean()
    assert auc > 0.95 and precision > 0.88 and recall > 0.88
