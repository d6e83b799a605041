"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed character n-grams.
A text is assigned to the codeword with the lowest exponential loss. Each bit is weighted by its measured
reliability for that language (Escalera, Pujol and Radeva, 2010), so the other bits can correct a wrong one.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.llm import words
from basketwave.llm.ordering import hash_sample_predicate
from basketwave.llm.tasks import map_groups, map_rows, find_run_starts
from basketwave.sources.folders import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_FEATURE_BITS = 17
_LONGEST_GRAM = 4
_STRETCH = 1 << 18
_MOST_BITS = 63
_LEARNERS = 4
_EPOCHS = 2
_STEP = 0.5
_CHECKED_EVERY = 8
# Lengths, in characters, of the excerpts added to the training data so the classifiers handle short texts.
_PASSAGES = (12, 24, 48, 96)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` (+1 or -1) and ``reliability`` have one row per language; ``weights`` has one row per feature.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the reliability-weighted exponential loss of the classifier margins for each codeword."""
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        return (bit_weights * np.exp(-self.codewords * np.clip(margins, -30, 30))).sum(
            axis=1
        )


def codewords(languages: int) -> np.ndarray:
    """Return the exhaustive code if it needs at most 63 bits, otherwise the best of 50 random codes."""
    num_splits = max(1, (1 << languages) // 2 - 1)
    if num_splits <= _MOST_BITS:
        return 1 - 2 * (
            np.arange(1, num_splits + 1) >> np.arange(languages)[:, None] & 1
        )
    rng = np.random.default_rng(0)
    balanced_code = np.repeat(
        np.resize([1, -1], languages)[:, None], _MOST_BITS, axis=1
    )
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(50)),
        key=lambda code: np.triu(code @ code.T, 1).max(),
    )


def fit_language_model(
    labelled_df: DataFrame, sample_size: int = 8000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang`` from at most ``sample_size`` rows, split evenly across languages.

    Every language gets at least one row. Rows with a null language or no letters are dropped, and texts
    are deduplicated. Several tasks each train on a partition of the sample and their weights are averaged.
    One eighth is held out to estimate per-bit reliability. Raises ``ValueError`` for more than 1,024 languages.
    """
    valid_df = labelled_df.select(
        words.doc_id(), words.text(), F.col("lang").cast("string").alias("lang")
    )
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = dict(valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = sorted(counts)
    code = codewords(len(counts))
    if not languages:
        return LanguageModel(
            [], code, np.zeros((1 << _FEATURE_BITS, 1), np.float32), np.ones(code.shape)
        )

    quota = max(1, sample_size // len(languages))
    label = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    fraction = F.lit(
        [min(1.0, (1.5 * quota + 20) / counts[lang]) for lang in languages]
    )[F.col("label")]
    candidates_df = (
        valid_df.withColumn("label", label)
        .filter(hash_sample_predicate(fraction, "doc_id", "text"))
        .select("label", "text")
    )
    row_num = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("text"))
    )
    sample_df = materialize(
        candidates_df.distinct()
        .withColumn("turn", row_num)
        .filter(F.col("turn") <= quota),
        "language-sample",
    )

    is_holdout = F.col("turn") % _CHECKED_EVERY == 0
    train_df = sample_df.filter(~is_holdout).withColumn(
        "learner", F.expr(f"turn div {_CHECKED_EVERY} % {_LEARNERS}")
    )
    weights_df = map_groups(
        train_df.groupBy("learner"),
        lambda table: [[_train_classifiers(table, code).tobytes()]],
        "weights binary",
    )
    weights = np.mean(
        [
            np.frombuffer(row.weights, np.float32)
            for row in sorted(weights_df.collect())
        ],
        axis=0,
    )
    weights = weights.reshape(-1, code.shape[1])
    return LanguageModel(
        languages,
        code,
        weights,
        _estimate_reliability(sample_df.filter(is_holdout), code, weights),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_loss_ratio: float = 2.0
) -> DataFrame:
    """Return doc_id, lang_pred, score, runner_up, wrong_bits and ambiguous for each row of ``docs``.

    Predictions use only the text, without truncation. The score is the nearest codeword's normalized inverse
    loss. A text is ambiguous unless the runner-up's loss is at least ``min_loss_ratio`` times the lowest loss.
    Ties go to the first language in code point order. The result is ``und`` with score 0 if the text is null
    or has no letters, or if the model has no languages. Duplicate rows produce duplicate results. Other
    columns are ignored, and empty input produces empty output.
    """
    # The broadcast weights are at most 2 ** 17 features by 63 bits: 33 MB.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(rows):
        local_model = broadcast_model.value
        for doc_id, text in rows:
            if not local_model.languages or not any(map(str.isalpha, text)):
                yield doc_id, UNDETERMINED, 0.0, None, None, True
                continue
            margins = _compute_margins(local_model.weights, _extract_features(text))
            losses = local_model.losses(margins)
            best, *others = np.argsort(losses, kind="stable")
            yield (
                doc_id,
                local_model.languages[best],
                float(1 / (losses[best] / losses).sum()),
                local_model.languages[others[0]] if others else None,
                int((local_model.codewords[best] * margins < 0).sum()),
                bool(others and losses[others[0]] < min_loss_ratio * losses[best]),
            )

    schema = "doc_id long, lang_pred string, score double, runner_up string, wrong_bits int, ambiguous boolean"
    return map_rows(docs.select(words.doc_id(), words.text()), predict, schema)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 32
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def _extract_features(text: str) -> np.ndarray:
    """Return the distinct hashed n-grams of a text, processing it in chunks to bound memory use."""
    padded = f" {text} "
    features = np.empty(0, np.uint32)
    for start in range(0, len(padded), _STRETCH):
        chunk = padded[start : start + _STRETCH + _LONGEST_GRAM - 1]
        code_points = _build_case_fold_table()[
            np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        ]
        ngrams = [features]
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(_LONGEST_GRAM):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]
            ) * np.uint32(0x9E3779B1)
            ngrams.append(hashes >> 32 - _FEATURE_BITS)
        features = np.sort(np.concatenate(ngrams))
        features = features[find_run_starts(features)]
    return features


def _compute_margins(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.full(len(features), len(features) ** -0.5, np.float32) @ weights.take(
        features, axis=0
    )


def _generate_training_examples(
    text: str, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    for length in _PASSAGES:
        if length < len(text):
            start = rng.integers(len(text) - length)
            yield _extract_features(text[start : start + length])
    yield _extract_features(text)


def _train_classifiers(table: pa.Table, code: np.ndarray) -> np.ndarray:
    """Train one logistic classifier per bit with AdaGrad and return the weight matrix."""
    table = table.sort_by([("turn", "ascending"), ("label", "ascending")])
    rng = np.random.default_rng(0)
    weights = np.zeros((1 << _FEATURE_BITS, code.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-4)
    for _ in range(_EPOCHS):
        for row_idx in rng.permutation(len(table)):
            target_bits = code[table["label"][row_idx].as_py()]
            for features in _generate_training_examples(
                table["text"][row_idx].as_py(), rng
            ):
                error = (
                    1 - np.tanh(target_bits * _compute_margins(weights, features) / 2)
                ) / 2
                gradient = (target_bits * error * len(features) ** -0.5).astype(
                    np.float32
                )
                squared_grad_sums[features] = updated_sums = (
                    squared_grad_sums.take(features, axis=0) + gradient**2
                )
                weights[features] += _STEP * gradient / np.sqrt(updated_sums)
    return weights


def _estimate_reliability(
    holdout_df: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each bit's holdout accuracy for each language, with Laplace (add-one) smoothing."""

    def evaluate_bits(rows):
        for label, text, row_num in rows:
            for features in _generate_training_examples(
                text, np.random.default_rng(row_num)
            ):
                yield label, (
                    code[label] * _compute_margins(weights, features) > 0
                ).tolist()

    results_df = map_rows(
        holdout_df.select("label", "text", "turn"),
        evaluate_bits,
        "label int, bits array<boolean>",
    )
    per_bit = results_df.select(
        "label", F.posexplode("bits").alias("bit", "correct")
    ).groupBy("label", "bit")
    reliability = np.full(code.shape, 0.5)
    for label, bit, accuracy in per_bit.agg(
        (F.count_if("correct") + 1) / (F.count("*") + 2)
    ).collect():
        reliability[label, bit] = accuracy
    return reliability
