"""Score toxicity by compression distance: how much better a text's windows compress with a toxic dictionary.

A toxic document is mostly ordinary words, so dictionaries trained on whole documents differ mainly by noise.
Each is therefore trained on discriminative words. The toxic dictionary uses words specific to toxic documents.
The ordinary dictionary uses the ordinary words that the toxic dictionary would also compress. The toxic
compressor includes the ordinary dictionary as a shared baseline, so that both compressors give the same length
for a window without toxic content.

Every window of a text is compressed with both. A logistic calibration, fitted on held-out documents, maps the
fractions of windows that save at least 1, 2 and 3 bytes to a probability.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Row

from creditloom.llm.batches import apply_row_udf
from creditloom.llm.labelled import StratifiedSample, sigmoid
from creditloom.llm.shingles import shingle_set
from creditloom.runtime import broadcast_object

DICTIONARY_BYTES = 1 << 17
MIN_MATCH = 5
SAVINGS_THRESHOLDS = (1, 2, 3)
# Smoothing term added to the window count, so that one spurious match does not flag a short text as toxic.
PRIOR_WINDOWS = 10

# A stem indicates toxicity when its log-likelihood ratio exceeds ``_EVIDENCE``. The ratio compares a toxic rate
# of ``_PURITY`` among the stem's documents with the base rate.
_EVIDENCE, _PURITY = 8.0, 0.9
_CALIBRATION_MODULUS = 4

_WORD_PATTERN = re.compile(r"\w+")
# Windows end at word boundaries and stay below the 64 literals at which zstandard starts entropy coding.
_WINDOW_BYTES = 55
_WINDOW_PATTERN = re.compile(
    rb"[^ ].{0,%d}(?= |$)|[^ ]{%d}" % (_WINDOW_BYTES - 1, _WINDOW_BYTES)
)
# zstandard stores a block uncompressed unless it saves several bytes, and skips matching in the last few bytes.
# Compressible padding ensures that every saved byte is reflected in the output length.
_PADDING_TEMPLATE = bytes(32) + b" %b " + b"\1" * 12


def _extract_words(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall((text or "").lower())


def _windows(words: Sequence[str]) -> list[bytes]:
    return [
        _PADDING_TEMPLATE % window
        for window in _WINDOW_PATTERN.findall(" ".join(words).encode())
    ]


def _train_dictionary(words: Iterable[str]) -> bytes:
    """Build dictionary content from words, running the zstandard trainer only if they exceed the size limit."""
    samples = [f" {word[:_WINDOW_BYTES]} \2".encode() for word in words]
    if sum(map(len, samples)) <= DICTIONARY_BYTES:
        return b"".join(samples)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=64, d=8, split_point=1.0
    ).as_bytes()


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=18,
        chain_log=18,
        search_log=6,
        min_match=MIN_MATCH,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\2" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _select_toxic_words(
    toxic_counts: Counter, ordinary_counts: Counter, toxic_rate: float
) -> list[str]:
    """Select words that indicate toxicity, as a whole word or by prefix, given per-class document frequencies."""

    def log_likelihood_ratio(n_toxic: int, n_ordinary: int) -> float:
        return n_toxic * math.log(_PURITY / toxic_rate) + n_ordinary * math.log(
            (1 - _PURITY) / (1 - toxic_rate)
        )

    def get_stems(word: str) -> list[str]:
        return [
            f"{word} "[:length]
            for length in range(MIN_MATCH - 1, min(len(word), 30) + 2)
        ]

    toxic_stems, ordinary_stems = Counter(), Counter()
    for word, count in toxic_counts.items():
        toxic_stems.update(dict.fromkeys(get_stems(word), count))
    frequent_stems = {
        stem
        for stem, count in toxic_stems.items()
        if log_likelihood_ratio(count, 0) > _EVIDENCE
    }
    for word, count in ordinary_counts.items():
        for stem in frequent_stems.intersection(get_stems(word)):
            ordinary_stems[stem] += count
    selected_stems = {
        stem
        for stem in frequent_stems
        if log_likelihood_ratio(toxic_stems[stem], ordinary_stems[stem]) > _EVIDENCE
    }
    return sorted(
        word
        for word in toxic_counts
        if log_likelihood_ratio(toxic_counts[word], ordinary_counts[word]) > 0
        and selected_stems & set(get_stems(word))
    )


@dataclass(frozen=True)
class Dictionaries:
    """The content of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, rows: Sequence[Row]) -> "Dictionaries":
        """Train both dictionaries on rows with a ``text`` and a 0/1 ``label``."""
        counts = Counter(), Counter()
        for row in rows:
            counts[row.label].update(set(_extract_words(row.text)))
        toxic_rate = min(0.5, (1 + sum(row.label for row in rows)) / (2 + len(rows)))
        toxic_dictionary = _train_dictionary(
            _select_toxic_words(counts[1], counts[0], toxic_rate)
        )
        compute_savings = cls(toxic_dictionary, b"").comparer()
        false_positives = sorted(
            word for word in counts[0] if max(compute_savings([word])) > 0
        )
        return cls(
            toxic_dictionary,
            _train_dictionary(sorted(false_positives, key=counts[0].get)),
        )

    def comparer(self) -> Callable[[Sequence[str]], list[int]]:
        """Return a function that maps a text's words to the bytes the toxic dictionary saves per window."""
        # Replacing the toxic content with filler keeps match offsets, and their encoding cost, identical.
        compress_ordinary = _make_compressor(self.ordinary + b"\2" * len(self.toxic))
        compress_toxic = _make_compressor(self.ordinary + self.toxic)
        return lambda words: [
            len(compress_ordinary(window)) - len(compress_toxic(window))
            for window in _windows(words)
        ]


def _savings_features(savings: list[int]) -> np.ndarray:
    window_counts = (np.array(savings)[:, None] >= SAVINGS_THRESHOLDS).sum(axis=0)
    return np.append(np.log1p(50 * window_counts / (len(savings) + PRIOR_WINDOWS)), 1)


def _calibrate(dictionaries: Dictionaries, rows: Sequence[Row]) -> np.ndarray:
    """Fit logistic coefficients, regularized towards a conservative prior that dominates on small samples."""
    compute_savings = dictionaries.comparer()
    features = np.array(
        [_savings_features(compute_savings(_extract_words(row.text))) for row in rows]
    ).reshape(-1, len(SAVINGS_THRESHOLDS) + 1)
    labels, weights = (
        np.array([(row.label, row.weight) for row in rows]).reshape(-1, 2).T
    )
    prior = np.append(np.ones(len(SAVINGS_THRESHOLDS)), -3.0)
    coefficients = np.zeros_like(prior)
    # Use an upper bound on the Hessian, so that every step reduces the loss.
    inverse_hessian_bound = np.linalg.inv(
        features.T * weights @ features / 4 + np.eye(len(prior))
    )
    while True:
        step = inverse_hessian_bound @ (
            features.T @ (weights * (sigmoid(features @ coefficients) - labels))
            + coefficients
            - prior
        )
        coefficients -= step
        if np.abs(step).max() < 1e-6:
            return coefficients


def _drop_near_duplicates(rows: Iterable[Row]) -> list[Row]:
    """Drop near-duplicates of earlier texts, whose rare words would otherwise look typical of their class."""
    seen, distinct_rows = set(), []
    for row in rows:
        signature = {
            (row.label, shingle) for shingle in shingle_set(row.text, 3)[:8].tolist()
        }
        if 2 * len(signature & seen) <= len(signature):
            distinct_rows.append(row)
        seen |= signature
    return distinct_rows


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and the logistic coefficients that calibrate their byte savings."""

    dictionaries: Dictionaries
    coefficients: np.ndarray

    def scorer(self) -> Callable[[str | None], float]:
        """Return a function that maps a text to its probability of being toxic."""
        compute_savings = self.dictionaries.comparer()
        return lambda text: sigmoid(
            _savings_features(compute_savings(_extract_words(text))) @ self.coefficients
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample: StratifiedSample = StratifiedSample(),
) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample. Without toxic examples, every text scores low."""
    rows = _drop_near_duplicates(
        sorted(sample.draw(docs, labels, label).collect(), key=lambda row: row.draw)
    )
    train_rows = [row for index, row in enumerate(rows) if index % _CALIBRATION_MODULUS]
    return ToxicityModel(
        Dictionaries.train(rows),
        _calibrate(Dictionaries.train(train_rows), rows[::_CALIBRATION_MODULUS]),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add the toxicity probability of each full ``text`` as ``output``, replacing any column of that name.

    A text that is null or has no words scores the same as one with no byte savings. The score depends only on
    the text, so ids may be null or duplicated. An empty input returns an empty DataFrame.
    """
    get_model = broadcast_object(docs.sparkSession, model)
    return docs.withColumn(
        output, apply_row_udf(lambda: get_model().scorer(), "double", "text")
    )
