"""A text quality classifier based on which of two zstandard dictionaries compresses a text better.

One dictionary is trained on good text and one on bad. Each text is compressed with both in small chunks, so the
dictionaries affect its end as much as its start. The *margin* is the number of bytes saved by the good dictionary
per byte of text. A logistic regression, fitted on labelled texts held out from both dictionaries, converts the margin
to a probability. Repetitive text compresses well without a dictionary and has a margin near zero regardless of
content, so the compression ratio is used as a second feature.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import column
from vaultweave.llm.blocks import make_blockwise_udf, make_struct_array
from vaultweave.llm.documents import (
    DEFAULT_FIELDS,
    DocumentFields,
    materialize_and_release_shuffles,
)

# Texts scoring below this are rejected. It is under 0.5 because dropping good text costs more than keeping bad text.
QUALITY_THRESHOLD = 0.3

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 1024
_DICTIONARY_BYTES = 110 * 1024

# Fixed overhead of every compressed chunk: the magic number, frame header and block header.
_FRAME_OVERHEAD_BYTES = 9

# Text size in bytes at which the evidence weight is 0.5. Scores of shorter texts shrink towards the average.
_HALF_EVIDENCE_BYTES = 128


@dataclass(frozen=True)
class CompressionModel:
    """The ``dictionaries`` for bad and good text, and a logistic regression on margin and ratio.

    ``slopes`` holds the coefficients, which apply after ``centre`` is subtracted from the features.
    """

    dictionaries: tuple[bytes, bytes]
    centre: tuple[float, float]
    slopes: tuple[float, float]
    intercept: float


def fit_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    sample_rows: int = 8000,
    excerpt_chars: int = 2048,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> CompressionModel:
    """Fit a model on the documents whose id has a ``label`` of 1 (good) or 0 (bad) in ``labels``.

    At most ``sample_rows`` labels are sampled by id hash. Half of the texts train the dictionaries, using excerpts of
    up to ``excerpt_chars``, and the rest are used in full to calibrate the score. Rows with a null id, any other
    label, or no text are ignored, and duplicates count once. With only one class or no examples, all texts get about
    the same score, which is 0.5 if there are no examples.
    """
    labels_df = labels.select(
        column(fields.id).alias("id"), column(label).cast("int").alias("label")
    )
    valid_labels = labels_df.where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    ).distinct()
    sampled_labels = valid_labels.orderBy(F.xxhash64("id"), "id", "label").limit(
        sample_rows
    )
    texts = docs.select(
        column(fields.id).alias("id"), column(fields.text).cast("string").alias("text")
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").where("text != ''")
    sample = materialize_and_release_shuffles(
        examples.groupBy("id", "label").agg(F.min("text").alias("text"))
    )

    # Split by text hash so that duplicates of training texts cannot leak into the calibration set.
    is_training = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    excerpt_start = (
        F.greatest((F.length("text") - excerpt_chars) / 2, F.lit(0)).cast("int") + 1
    )
    excerpt = F.substring("text", excerpt_start, F.lit(excerpt_chars)).cast("binary")
    excerpts = sorted(
        sample.where(is_training)
        .select(F.xxhash64("text"), "label", excerpt)
        .distinct()
        .collect()
    )
    bad_dict, good_dict = (
        _train_dictionary([bytes(text) for _, y, text in excerpts if y == target])
        for target in (0, 1)
    )

    calibration_df = sample.where(~is_training).select(
        "label",
        _compute_features((bad_dict, good_dict), F.col("text")).alias("measures"),
    )
    points = np.array(
        sorted(calibration_df.select("label", "measures.*").collect()), float
    ).reshape(-1, 4)
    return CompressionModel(
        (bad_dict, good_dict),
        *_fit_logistic_regression(points[:, 0], points[:, 1:3], points[:, 3]),
    )


def score_quality(
    docs: DataFrame, model: CompressionModel, text: str = "text"
) -> DataFrame:
    """Score ``docs``, adding or replacing the ``margin``, ``score`` and ``predicted`` columns.

    ``score`` is the probability of label 1, and ``predicted`` is 1 if it is at least ``QUALITY_THRESHOLD``. Both
    depend only on the text, which is never truncated. Null and empty texts score 0. Each row, including duplicates,
    is scored independently, without a shuffle. Empty input produces empty output.
    """
    features = _compute_features(model.dictionaries, column(text))
    score = _predict_probability(model, features)
    predicted = (score >= QUALITY_THRESHOLD).cast("int")
    return docs.withColumns(
        {"margin": features["margin"], "score": score, "predicted": predicted}
    )


def keep_good(
    docs: DataFrame,
    model: CompressionModel,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Filter ``docs`` to rows whose :func:`score_quality` score is at least ``threshold``, leaving them unchanged."""
    return docs.where(
        _predict_probability(model, _compute_features(model.dictionaries, column(text)))
        >= threshold
    )


def _predict_probability(model: CompressionModel, features: Column) -> Column:
    margin = features["margin"] - model.centre[0]
    ratio = features["ratio"] - model.centre[1]
    logit = model.intercept + features["evidence"] * (
        model.slopes[0] * margin + model.slopes[1] * ratio
    )
    return F.when(features["evidence"] > 0, 1 / (1 + F.exp(-logit))).otherwise(0.0)


def _compute_features(dictionaries: tuple[bytes, bytes], text: Column) -> Column:
    def make_feature_extractor():
        return partial(
            _compute_block_features,
            [_create_compressor(dictionary) for dictionary in dictionaries],
        )

    return make_blockwise_udf(
        make_feature_extractor, "margin double, ratio double, evidence double"
    )(text.cast("string"))


def _compute_block_features(
    compressors: list[zstandard.ZstdCompressor], texts: pa.Array
) -> pa.Array:
    sizes = []
    for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
        chunks = _pieces(text)
        compressed_sizes = [
            sum(
                len(compressor.compress(chunk)) - _FRAME_OVERHEAD_BYTES
                for chunk in chunks
            )
            for compressor in compressors
        ]
        sizes.append((len(text), *compressed_sizes))
    raw_size, size_with_bad, size_with_good = np.array(sizes, float).T
    return make_struct_array(
        margin=(size_with_bad - size_with_good) / np.maximum(raw_size, 1),
        ratio=np.minimum(size_with_bad, size_with_good) / np.maximum(raw_size, 1),
        evidence=raw_size / (raw_size + _HALF_EVIDENCE_BYTES),
    )


def _pieces(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _train_dictionary(excerpts: list[bytes]) -> bytes:
    """Use the excerpts as a raw dictionary if they fit; otherwise let zstandard select the most useful segments."""
    if sum(map(len, excerpts)) <= _DICTIONARY_BYTES:
        return b"".join(excerpts)
    chunks = [chunk for excerpt in excerpts for chunk in _pieces(excerpt)]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _fit_logistic_regression(
    labels: np.ndarray, features: np.ndarray, evidence: np.ndarray
) -> tuple[tuple, tuple, float]:
    """Fit a logistic regression with a small L2 penalty by Newton's method. Return its centre, slopes and intercept."""
    if len(labels) == 0:
        return (0.0, 0.0), (0.0, 0.0), 0.0
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design_matrix = np.column_stack(
        [np.ones(len(labels)), evidence[:, None] * (features - mean) / std]
    )
    l2_penalty, weights = 0.1, np.zeros(3)
    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + l2_penalty * np.eye(3)
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + l2_penalty * weights
        )
    return tuple(mean.tolist()), tuple((weights[1:] / std).tolist()), float(weights[0])
