"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from helpside.llm.batches import (
    lengths_to_offsets,
    chunked_udf,
    to_list_array,
    map_chunks,
    offsets_to_segment_ids,
)
from helpside.llm.crf import CrfParams, fit_crf
from helpside.llm.documents import text_or_empty
from helpside.llm.line_features import FEATURES, extract_line_features

MIN_SCORE = 0.7

_TRAINING_CHAIN_LINES = 32
_EXAMPLE_SCHEMA = pa.schema(
    {"draw": pa.int64(), "label": pa.int32(), "lines": pa.list_(pa.float32())}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "line_scores": pa.list_(pa.float64())}
)


class QualityModel(NamedTuple):
    """A fitted CRF, with the ``center`` and ``scale`` used to standardise its line features."""

    center: np.ndarray
    scale: np.ndarray
    chain: CrfParams

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict each line's probability of being good, and the length-weighted mean per text."""
        lines = extract_line_features(texts)
        inputs = _add_neighbor_features(
            (lines.features - self.center) / self.scale, lines.bounds
        )
        probs = self.chain.marginals(inputs, lines.bounds)
        doc_idx = offsets_to_segment_ids(lines.bounds)
        lengths = np.bincount(doc_idx, lines.lengths, len(texts))
        scores = np.bincount(doc_idx, probs * lines.lengths, len(texts)) / np.maximum(
            lengths, 1
        )
        return pa.StructArray.from_arrays(
            [scores, to_list_array(lines.bounds, probs)], type=_PREDICTION_TYPE
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 24,
    l2_penalty: float = 1.0,
) -> QualityModel:
    """Fit a quality model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Lines inherit their document's label. Examples are concatenated in random order so that the
    CRF also sees transitions from good to bad text, like those within a document.

    Null and conflicting labels are ignored, and duplicate ids use the lexicographically smallest
    text. With no training examples, the model predicts a probability of 0.5 for every line.

    Args:
        max_documents: the maximum sample size. Documents are sampled by a hash of their id.
        max_lines: the maximum number of evenly spaced lines per sampled document. Together with
            ``max_documents``, it bounds training memory. Features are computed on the full text.
        l2_penalty: the strength of the L2 regularisation applied to all parameters.
    """

    def extract_examples(batch: pa.RecordBatch) -> dict:
        lines = extract_line_features(batch["text"])
        counts = np.diff(lines.bounds)
        offsets = lengths_to_offsets(np.minimum(counts, max_lines))
        doc = offsets_to_segment_ids(offsets)
        line_idx = (
            (np.arange(len(doc)) - offsets[doc]) * counts[doc] // np.diff(offsets)[doc]
        )
        features = lines.features[lines.bounds[doc] + line_idx].astype(np.float32)
        flat_features = to_list_array(offsets * len(FEATURES), features.ravel())
        return {"draw": batch["draw"], "label": batch["label"], "lines": flat_features}

    sample = _sample_labelled_docs(docs, labels, max_documents)
    examples = map_chunks(sample, extract_examples, _EXAMPLE_SCHEMA).collect()
    examples.sort(key=lambda example: example.draw)
    features = np.concatenate([[], *(row.lines for row in examples)]).reshape(
        -1, len(FEATURES)
    )
    n_lines = np.array([len(row.lines) // len(FEATURES) for row in examples], np.int64)
    line_labels = np.repeat([float(row.label) for row in examples], n_lines)

    scaler_input = features if len(features) else np.zeros((1, len(FEATURES)))
    center = scaler_input.mean(axis=0)
    scale = np.maximum(scaler_input.std(axis=0), 0.05)
    chain_offsets = np.append(
        np.arange(0, len(features), _TRAINING_CHAIN_LINES), len(features)
    )
    inputs = _add_neighbor_features((features - center) / scale, chain_offsets)
    return QualityModel(
        center, scale, fit_crf(inputs, line_labels, chain_offsets, l2_penalty)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a document ``score`` from 0 to 1 and ``line_scores`` for the non-blank lines.

    Each row is scored independently from its full text, so there is no shuffle, and duplicate rows
    or null ids do not affect the result. Null, empty or blank text scores 0. Existing ``score``
    and ``line_scores`` columns are overwritten.
    """
    prediction = _predict_quality(model)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_TYPE.names})


def keep_good_documents(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter ``docs`` to rows with a quality score of at least ``min_score``, adding no columns."""
    return docs.where(_predict_quality(model)["score"] >= min_score)


def _predict_quality(model: QualityModel) -> Column:
    return chunked_udf(model.judge, _PREDICTION_TYPE)(text_or_empty())


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    quality = col("quality").cast("int")
    valid_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(quality).alias("label"), F.max(quality).alias("highest"))
        .where(col("label") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled = (
        valid_labels.withColumn("draw", xxhash64("doc_id")).orderBy("draw").limit(size)
    )
    texts = docs.select("doc_id", text_or_empty()).join(broadcast(sampled), "doc_id")
    return texts.groupBy("draw", "label").agg(F.min("text").alias("text"))


def _add_neighbor_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the CRF inputs. At chain boundaries, pad missing neighbours with the line itself."""
    line_idx = np.arange(len(features))
    chain_idx = offsets_to_segment_ids(offsets)
    prev_line = features[np.maximum(line_idx - 1, offsets[chain_idx])]
    next_line = features[np.minimum(line_idx + 1, offsets[chain_idx + 1] - 1)]
    # Weight by length, since ratio features are more informative for long lines than short ones.
    weighted = features * np.tanh(features[:, [FEATURES.index("log_words")]])
    return np.column_stack(
        [features, weighted, prev_line, next_line, np.ones(len(features))]
    )
