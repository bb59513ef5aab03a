import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from helpside.llm import queries
from helpside.llm.crf import CrfParams, log_loss
from helpside.llm.line_features import FEATURES, extract_line_features
from helpside.llm.quality import fit_quality_model, keep_good_documents, score_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    preserves_extra_columns,
    generate_text,
    words,
)


def good_text(seed: object, n_lines: int = 4) -> str:
    return "\n".join(
        f"{generate_text((seed, line), 20).capitalize()}." for line in range(n_lines)
    )


def bad_text(seed: object, n_lines: int = 4) -> str:
    # Synthetic text, intentionally corrupted.
    return "\n".join(
        "$$$ ".join(words((seed, line), 20)).upper() for line in range(n_lines)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, (good_text if doc_id % 2 else bad_text)(doc_id))
        for doc_id in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)]
    labels += [(1, 1), (3, 0), (5, None), (None, 1), (9001, 1), (9006, 1), (777, 0)]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    return fit_quality_model(
        make_corpus(spark, rows + EDGE_CASE_ROWS), labels_df, max_documents=100
    )


def compute_label_sequence_probabilities(
    crf: CrfParams, features: np.ndarray
) -> dict[tuple, float]:
    weights = {
        labels: np.exp(
            features @ crf.weights @ labels
            + crf.coupling * sum(a == b for a, b in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(features))
    }
    return {
        labels: weight / sum(weights.values()) for labels, weight in weights.items()
    }


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 3))
    offsets = np.array([0, 1, 6, 9])
    labels = rng.integers(0, 2, 9)
    params = rng.normal(size=4)
    crf = CrfParams(params[:3], params[3])
    distributions = [
        compute_label_sequence_probabilities(crf, features[a:b])
        for a, b in pairwise(offsets)
    ]
    expected = [
        sum(np.array(seq) * p for seq, p in dist.items()) for dist in distributions
    ]
    assert crf.marginals(features, offsets) == pytest.approx(np.concatenate(expected))

    loss, gradient = log_loss(crf, features, labels, offsets)
    likelihoods = [
        dist[tuple(labels[a:b])]
        for dist, (a, b) in zip(distributions, pairwise(offsets))
    ]
    assert loss == pytest.approx(-np.log(likelihoods).sum())
    perturbed_crfs = [
        CrfParams(theta[:3], theta[3]) for theta in params + 1e-7 * np.eye(4)
    ]
    perturbed_losses = [
        log_loss(perturbed, features, labels, offsets)[0]
        for perturbed in perturbed_crfs
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=1e-4
    )


def test_line_features_match_hand_computed_values():
    lines = extract_line_features(
        pa.array(["go go far away.\n\n  AB!! #x \ngo go far away.", "", "go"])
    )
    first, second, _, last = (dict(zip(FEATURES, row)) for row in lines.features)
    assert lines.bounds.tolist() == [0, 3, 3, 4] and lines.lengths.tolist() == [
        15,
        7,
        15,
        2,
    ]
    assert (first["words_repeated_in_line"], first["words_repeated_at_once"]) == (
        0.5,
        0.25,
    )
    assert (first["phrases_repeated_in_text"], first["ends_with_full_stop"]) == (0.5, 1)
    assert (first["log_copies_in_text"], last["log_copies_in_text"]) == (np.log(2), 0)
    assert second["upper_case"] == second["emphasis"] == np.sqrt(2 / 7)
    assert second["words_starting_oddly"] == second["words_ending_oddly"] == 0.5


def test_document_score_is_length_weighted_mean_of_line_scores(model):
    text = f"{good_text('new', 6)}\n{bad_text('new', 3)}"
    [prediction] = model.judge(pa.array([text])).to_pylist()
    assert [round(score) for score in prediction["line_scores"]] == [1] * 6 + [0] * 3
    lengths = [len(line.encode()) for line in text.split("\n")]
    assert prediction["score"] == pytest.approx(
        np.average(prediction["line_scores"], weights=lengths)
    )
    assert model.chain.coupling > 0


def test_edge_case_rows_are_scored_independently(spark, model):
    docs_df = make_corpus(
        spark, [(1, good_text("a")), (2, bad_text("b")), *EDGE_CASE_ROWS]
    )
    scored = score_quality(docs_df, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 2 and preserves_extra_columns(
        scored, "score"
    )
    for row in scored:
        expected_score = model.judge(pa.array([row.text or ""]))[0]["score"].as_py()
        assert 0 <= row.score <= 1 and row.score == pytest.approx(expected_score)
        assert row.score == 0 or row.text.strip()
    retained = keep_good_documents(docs_df, model).collect()
    assert to_multiset(retained, "doc_id") == to_multiset(
        [row for row in scored if row.score >= 0.7], "doc_id"
    )
    assert preserves_extra_columns(retained) and {1, 2} & {
        row.doc_id for row in retained
    } == {1}


def test_model_without_training_data_returns_neutral_score(spark):
    empty_df = make_corpus(spark, [])
    model = fit_quality_model(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert model.judge(pa.array(["Any text"]))[0]["score"].as_py() == 0.5
    assert score_quality(empty_df, model).collect() == []


def test_held_out_accuracy(spark, data_dir):
    scored = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    labels = dict(
        spark.read.parquet(f"{data_dir}/labels.parquet")["doc_id", "quality"].collect()
    )
    test_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    train_ids = {
        row.doc_id for row in queries.read_training_labels(spark, data_dir).collect()
    }
    assert train_ids == set(labels) - {row.doc_id for row in test_rows}
    for label in (0, 1):
        is_correct = [
            row.predicted == label for row in test_rows if labels[row.doc_id] == label
        ]
        assert np.mean(is_correct) > 0.9
