"""Language identification using error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed character n-grams.
A text is assigned the language whose codeword is nearest to the classifiers' margins, with each bit's loss
weighted by that bit's reliability for the language (Escalera, Pujol and Radeva, TPAMI 2010).
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from fallow.llm.batches import (
    to_code_points,
    apply_text_udf,
    unicode_categories,
    with_struct_fields,
)
from fallow.llm.fitting import log_softmax, minimize, sigmoid
from fallow.llm.frames import balanced_sample
from fallow.storage.scratch import materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 13
RIDGE = 0.01

# Augment each training text with an excerpt of up to this many words, so the model also handles short texts.
EXCERPT_WORDS = 8

# Hold out every Nth training document to estimate the reliability of each bit.
VALIDATION_STRIDE = 5

_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """`codewords` (+1 or -1) and `reliability` have one row per language; `weights` has one column per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss between its codeword and the margins."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        # Two codewords differ in about half their bits, so twice the mean loss is on the scale of one classifier.
        return np.exp(log_softmax(-2 * losses))


def fit_language_model(labelled: DataFrame, max_documents: int = 2000) -> LanguageModel:
    """Fit a model on `doc_id`, `text` and `lang` columns, ignoring rows with a null language or no letters.

    Training uses at most `max_documents`, sampled evenly across languages, with 64 KB of features per document.
    """
    sample = balanced_sample(
        labelled.select("doc_id", "text", "lang"), "lang", max_documents
    )
    featurized = materialize(
        sample.filter(col("text").rlike(r"\p{L}")).select(
            xxhash64("text").alias("order"),
            "lang",
            apply_text_udf(_encode_training_features, "binary").alias("features"),
        )
    )
    examples = featurized.orderBy("order", "lang").limit(max_documents).collect()
    languages, labels = np.unique(
        [example.lang for example in examples], return_inverse=True
    )
    codewords = make_codewords(len(languages))
    features = np.zeros((2 * len(examples), 2**FEATURE_BITS), np.float32)
    for feature_pair, example in zip(
        features.reshape(-1, 2 * 2**FEATURE_BITS), examples, strict=True
    ):
        indices, values = np.frombuffer(example.features, np.uint16).reshape(2, -1)
        feature_pair[indices] = values.view(np.float16)

    labels = np.repeat(labels, 2)
    bits = codewords[labels]
    held_out = np.arange(len(labels)) // 2 % VALIDATION_STRIDE == VALIDATION_STRIDE - 1
    initial_weights = _fit_bit_classifiers(
        features, bits, ~held_out, np.zeros((features.shape[1], bits.shape[1]))
    )
    is_correct = (features @ initial_weights) * bits > 0
    reliability = np.ones(codewords.shape)
    np.add.at(reliability, labels[held_out], is_correct[held_out])
    reliability /= reliability.sum(axis=1, keepdims=True)
    weights = _fit_bit_classifiers(
        features, bits, np.ones(len(labels), bool), initial_weights.astype(float)
    )
    return LanguageModel(tuple(languages.tolist()), codewords, weights, reliability)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, its probability `score` and an `ambiguous` flag, based only on each document's full text.

    A prediction is ambiguous if the top two probabilities differ by less than `min_score_gap`. Ties resolve
    to the language that sorts first. Null texts and texts without letters get "und" with score 0, as do
    all texts if the model has no languages. Duplicate rows are classified independently.
    """

    def identify(text: str) -> tuple[str, float, bool]:
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        probabilities = model.decode(extract_ngram_features(text) @ model.weights)
        *_, second_best, best = 0.0, *np.sort(probabilities)
        return (
            model.languages[probabilities.argmax()],
            float(best),
            bool(best - second_best < min_score_gap),
        )

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_struct_fields(
        docs,
        apply_text_udf(lambda texts: list(map(identify, texts.to_pylist())), schema),
    )


def make_codewords(n_languages: int) -> np.ndarray:
    """Return Hadamard matrix rows without constant or duplicate bits. The code is exhaustive up to six languages."""
    order = max(32, 2 ** (n_languages - 1).bit_length())
    rows = np.array(sorted(range(order), key=int.bit_count)[:n_languages], int)
    bits = np.unique(np.bitwise_count(rows[:, None] & np.arange(order)) % 2, axis=1)
    return 1.0 - 2.0 * bits[:, bits.any(axis=0)]


def extract_ngram_features(text: str) -> np.ndarray:
    """Return square roots of the hashed n-grams' relative frequencies. Runs of non-letters collapse to one space."""
    characters = to_code_points(f" {text.lower()} ")
    is_letter = _build_letter_mask().take(characters)
    characters = np.where(is_letter, characters, ord(" "))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    counts = np.zeros(2**FEATURE_BITS, np.int64)
    hashes = np.zeros(len(characters) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + characters[offset:]) * _HASH_MULTIPLIER
        counts += np.bincount(hashes >> (32 - FEATURE_BITS), minlength=len(counts))
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


@cache
def _build_letter_mask() -> np.ndarray:
    return np.isin(unicode_categories().astype("S1"), [b"L", b"M"])


def _encode_training_features(texts: pa.StringArray) -> list[bytes]:
    """Encode the concatenated features of each text and its excerpt as a sparse vector: 16-bit indices, then values."""
    encoded = []
    for text in texts.to_pylist():
        words = text.split()
        excerpt = " ".join(words[len(words) // 2 :][: 1 + len(text) % EXCERPT_WORDS])
        features = np.concatenate(
            [extract_ngram_features(text), extract_ngram_features(excerpt)]
        )
        indices = np.flatnonzero(features)
        encoded.append(
            indices.astype(np.uint16).tobytes()
            + features[indices].astype(np.float16).tobytes()
        )
    return encoded


def _fit_bit_classifiers(
    features: np.ndarray,
    bits: np.ndarray,
    mask: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        signed_margins = bits * (features @ weights.astype(np.float32))
        residuals = (-bits * sigmoid(-signed_margins) * mask[:, None]).astype(
            np.float32
        )
        loss = np.logaddexp(0, -signed_margins[mask]).sum() + RIDGE / 2 * np.vdot(
            weights, weights
        )
        return loss, (residuals.T @ features).T + RIDGE * weights

    return minimize(objective, initial_weights, steps=30, tolerance=1e-3).astype(
        np.float32
    )
