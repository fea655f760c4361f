"""The quality and toxicity classifiers. The insults and the junk are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit, regexp_count

from tallyhouse.llm import quality_classifier, recurrent
from tallyhouse.llm.quality_classifier import (
    PassageBags,
    fit_quality_model,
    score_quality,
    train_quality_model,
)
from tallyhouse.llm.queries import DOCUMENTS, LABELS, quality_scores, toxicity_scores
from tallyhouse.llm.rows import WORD_PATTERN
from tallyhouse.llm.toxicity import (
    THRESHOLD,
    Windows,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train_toxicity,
)
from tallyhouse.sources.files import read_table
from tests.llm.support import (
    SYLLABLES,
    TEXT_SCHEMA,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import get_feed_dir, collect_sorted_rows, collect_sorted_values


def make_text_with_insertion(seed, count, insertion, position):
    base_words = words(seed, count)
    return " ".join([*base_words[:position], insertion, *base_words[position:]])


def make_junk_text(seed):
    return " ".join(f"{word.upper()}$$$" for word in words(seed, 70))


@pytest.fixture(scope="module")
def quality_model():
    texts = [
        (
            prose(n, 40 + 3 * n)
            if n % 2
            else make_text_with_insertion(n, 3 * n, make_junk_text(n), n)
        )
        for n in range(300)
    ]
    return train_quality_model(pa.array(texts), np.arange(300, dtype=np.float32) % 2)


@pytest.fixture(scope="module")
def toxicity_model():
    insults = [f"grobft{SYLLABLES[n % 15]}" for n in range(400)]
    texts = [
        (
            make_text_with_insertion(n, 150, insults[n], n % 151)
            if n % 4 == 0
            else prose(n, 150)
        )
        for n in range(400)
    ]
    return train_toxicity(pa.array(texts), (np.arange(400) % 4 == 0).astype(np.float32))


def assert_gradients(loss_fn, params, gradients):
    rng = np.random.default_rng(1)
    for name, param in params.items():
        perturbation = 1e-6 * rng.standard_normal(param.shape)
        param += perturbation
        loss_plus = loss_fn()
        param -= 2 * perturbation
        loss_minus = loss_fn()
        param += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-4
        ), name


def random_weights_like(weights, rng):
    return {
        name: rng.standard_normal(value.shape) / 2 for name, value in weights.items()
    }


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = random_weights_like(quality_classifier.init_weights(rng, 5), rng)
    bags = PassageBags(rng.standard_normal((9, 5)), np.array([1, 5, 3]))
    d_logits = rng.standard_normal(3)
    gradients = quality_classifier.backward(
        weights, bags, quality_classifier.forward(weights, bags)[1], d_logits
    )
    assert_gradients(
        lambda: quality_classifier.forward(weights, bags)[0] @ d_logits,
        weights,
        gradients,
    )


def test_gru_gradients_match_finite_differences_and_padding_is_ignored():
    rng = np.random.default_rng(0)
    weights = random_weights_like(recurrent.initial_weights(rng, 3, 4), rng)
    inputs = rng.standard_normal((6, 3, 3))
    mask = np.arange(6)[:, None] < [6, 1, 4]
    d_logits = rng.standard_normal(3)
    logits, trace = recurrent.forward(weights, inputs, mask)
    gradients, d_inputs = recurrent.backward(weights, trace, d_logits)
    weights_and_inputs = weights | {"inputs": inputs}
    gradients = gradients | {"inputs": d_inputs}
    assert_gradients(
        lambda: recurrent.forward(weights, inputs, mask)[0] @ d_logits,
        weights_and_inputs,
        gradients,
    )
    assert recurrent.forward(weights, inputs[:4, 2:], mask[:4, 2:])[0] == pytest.approx(
        logits[2:]
    )


def sigmoid(values):
    return 1 / (1 + np.exp(-values))


def pooled_logit(weights, states, attention_scores):
    attention = np.exp(attention_scores) / np.exp(attention_scores).sum()
    return (
        sum(
            alpha * (weights["output"] @ state)
            for alpha, state in zip(attention, states)
        )
        + weights["bias"][0]
    )


def test_gated_attention_matches_reference_implementation():
    rng = np.random.default_rng(0)
    weights = random_weights_like(quality_classifier.init_weights(rng, 5), rng)
    expected = []
    bags = [rng.standard_normal((size, 5)) for size in (1, 5, 3)]
    for bag in bags:
        encodings = [
            np.tanh(weights["encoder"] @ passage + weights["encoder_bias"])
            for passage in bag
        ]
        gated = [
            np.tanh(weights["content"] @ encoding) * sigmoid(weights["gate"] @ encoding)
            for encoding in encodings
        ]
        expected.append(
            pooled_logit(
                weights, encodings, [weights["query"] @ encoding for encoding in gated]
            )
        )
    assert quality_classifier.forward(
        weights, PassageBags(np.vstack(bags), np.array([1, 5, 3]))
    )[0] == pytest.approx(expected)


def test_bidirectional_gru_matches_reference_implementation():
    rng = np.random.default_rng(0)
    weights = random_weights_like(recurrent.initial_weights(rng, 3, 4), rng)
    inputs = rng.standard_normal((6, 3, 3))

    def iter_hidden_states(direction, sequence):
        state = np.zeros(4)
        for embedding in sequence:
            input_proj = np.split(
                weights["input"][direction] @ embedding
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update_gate = sigmoid(input_proj[0] + hidden_proj[0])
            reset_gate = sigmoid(input_proj[1] + hidden_proj[1])
            state = (1 - update_gate) * state + update_gate * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            yield state

    lengths, expected = [6, 1, 4], []
    for window, length in enumerate(lengths):
        window_inputs = inputs[:length, window]
        states = np.hstack(
            [
                [*iter_hidden_states(0, window_inputs)],
                [*iter_hidden_states(1, window_inputs[::-1])][::-1],
            ]
        )
        expected.append(
            pooled_logit(
                weights,
                states,
                [weights["query"] @ np.tanh(weights["key"] @ s) for s in states],
            )
        )
    assert recurrent.forward(weights, inputs, np.arange(6)[:, None] < lengths)[
        0
    ] == pytest.approx(expected)


def test_attention_detects_junk_passage_at_end_of_long_text(quality_model):
    scores, attention = quality_model.score(
        pa.array([prose("new", 1500), f"{prose('new', 1500)} {make_junk_text('new')}"])
    )
    assert scores[0] > 0.9 and scores[1] < 0.1
    assert (
        sum(attention[1].as_py()) == pytest.approx(1, abs=1e-4)
        and sum(attention[1].as_py()[-2:]) > 0.5
    )


@pytest.mark.parametrize("count", [0, 1, 48, 49, 88, 89, 500])
def test_windows_cover_every_word(count):
    windows = Windows(
        pa.array(["before", " ".join(f"w{n}" for n in range(count)), "after"])
    )
    word_ids, mask = windows.words_in(np.flatnonzero(windows.owners == 1))
    assert set(word_ids[mask]) == set(range(1, count + 1))


def test_detects_unseen_insult_variant_anywhere_in_long_text(toxicity_model):
    texts = [
        make_text_with_insertion("new", 5000, "Grobftom!", position)
        for position in (0, 47, 2500, 5000)
    ] + [prose("new", 5000)]
    assert (toxicity_model.score(pa.array(texts)) >= THRESHOLD).tolist() == [
        True
    ] * 4 + [False]


def test_scores_all_edge_case_rows(frame, quality_model, toxicity_model):
    documents_df = with_conflicting_columns(frame(TEXT_SCHEMA, *make_edge_case_rows(1)))
    for scored_df in (
        score_quality(documents_df, quality_model),
        score_toxicity(documents_df, toxicity_model),
    ):
        doc_ids, scores = zip(*collect_sorted_rows(scored_df, "doc_id", "score"))
        assert doc_ids == (None, 1, 2, 3, 4, 5, 6, 7, 7)
        assert all(0 <= score <= 1 for score in scores)
        assert scores[1] == pytest.approx(scores[2]) and scores[-1] == pytest.approx(
            scores[-2]
        )


def test_drops_only_toxic_rows_and_preserves_columns(frame, toxicity_model):
    filtered_df = drop_toxic(
        with_conflicting_columns(
            frame(
                TEXT_SCHEMA,
                *make_edge_case_rows(1),
                (9, make_text_with_insertion(9, 90, "grobftba", 9)),
            )
        ),
        toxicity_model,
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        with_conflicting_columns(frame(TEXT_SCHEMA, *make_edge_case_rows(1)))
    )


def test_empty_labels_give_neutral_quality_score_and_no_toxic_rows(frame):
    documents_df = frame(TEXT_SCHEMA, (1, "some words"))
    labels_df = frame(LABELS.ddl)
    quality = fit_quality_model(documents_df, labels_df)
    toxicity = fit_toxicity(frame(TEXT_SCHEMA), labels_df)
    assert score_quality(documents_df, quality).first().score == 0.5
    assert drop_toxic(documents_df, toxicity).count() == 1
    assert (
        score_quality(frame(TEXT_SCHEMA), quality).count()
        == score_toxicity(frame(TEXT_SCHEMA), toxicity).count()
        == 0
    )


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(quality_scores, "quality", 0.98), (toxicity_scores, "toxic", 0.88)],
)
def test_held_out_accuracy_per_class(spark, query, label, least):
    feed_dir = get_feed_dir("sf0.1")
    predictions_df = (
        query(spark, feed_dir)
        .filter("held_out")
        .join(read_table(spark, feed_dir, LABELS), "doc_id")
    )
    accuracies = collect_sorted_rows(
        predictions_df.groupBy(label).agg(
            avg((col("predicted") == col(label)).cast("int"))
        )
    )
    assert len(accuracies) == 2 and all(accuracy >= least for _, accuracy in accuracies)


def test_toxicity_false_positive_rate_is_low_on_long_texts(spark):
    feed_dir = get_feed_dir("sf0.1")
    predictions_df = toxicity_scores(spark, feed_dir).join(
        read_table(spark, feed_dir, LABELS), "doc_id"
    )
    long_documents_df = read_table(spark, feed_dir, DOCUMENTS).filter(
        regexp_count("text", lit(WORD_PATTERN)) >= 1000
    )
    predicted_labels = collect_sorted_values(
        predictions_df.filter("held_out AND toxic = 0").join(
            long_documents_df, "doc_id"
        ),
        "predicted",
    )
    assert len(predicted_labels) > 50 and np.mean(predicted_labels) < 0.02


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, query):
    feed_dir = get_feed_dir("sf0.001")
    labels_df = read_table(spark, feed_dir, LABELS)
    is_held_out = expr("int(crc32(string(doc_id)) % 3 = 1)")
    flipped_df = labels_df.withColumns(
        {name: col(name).bitwiseXOR(is_held_out) for name in ("quality", "toxic")}
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{feed_dir}/documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, feed_dir)
    )
