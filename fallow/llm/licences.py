"""Detect licence notices with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression over binary unigram and bigram features, with an
"unknown" class for paragraphs that grant no known licence. The temperature and the "unknown" bias are
calibrated on a holdout set. Paragraphs are split on line breaks, unless the next line starts in lower
case, as wrapped lines in a file header do. Scanning is a narrow transformation and needs no shuffle.

A paragraph can contain several notices, which would compete for a single label. Each family it mentions
is therefore scored separately, masking features found only in the other mentioned families' templates.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fallow.llm.batches import (
    Tokens,
    tokenize_lowercase,
    apply_text_udf,
    lookup_vocab_indices,
)
from fallow.llm.fitting import log_softmax, minimize
from fallow.llm.licence_texts import TEMPLATES, UNKNOWN

RIDGE = 0.3

# Every Nth example is held out for calibration.
CALIBRATION_STRIDE = 4

# Matches a line break and optional comment markers, followed by a lower-case letter.
_LINE_WRAP_PATTERN = r"\r?\n[ \t#*/;>-]*(\p{Ll})"

_SPDX_TAG = ("spdx", "license", "identifier")

_NOTICES_TYPE = "array<struct<paragraph: int, family: string, probability: double, similarity: double>>"


@dataclass(frozen=True)
class Ngrams:
    """Feature vocabulary: unigrams (`words`), then bigrams (`pairs`, sorted codes of two indices into `words`)."""

    words: list[str]
    pairs: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens) -> "Ngrams":
        """Build the vocabulary from all unigrams and bigrams in the tokenized paragraphs."""
        words = sorted(tokens.values.unique().to_pylist())
        return cls(words, np.unique(_encode_known_ngrams(tokens, words)[1][1]))

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def present(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the sparse binary paragraph-by-feature matrix."""
        (unigram_rows, unigram_codes), (bigram_rows, bigram_codes) = (
            _encode_known_ngrams(tokens, self.words)
        )
        in_vocab = np.isin(bigram_codes, self.pairs)
        rows = np.concatenate([unigram_rows, bigram_rows[in_vocab]])
        columns = np.concatenate(
            [
                unigram_codes,
                len(self.words) + np.searchsorted(self.pairs, bigram_codes[in_vocab]),
            ]
        )
        return np.divmod(pc.unique(rows * len(self) + columns).to_numpy(), len(self))


@dataclass(frozen=True)
class LicenceModel:
    """Fitted licence classifier. `weights` has one row per family, "unknown" first, with the bias in the last column.

    `template_features` is a boolean mask of the features in each family's templates, one row per family.
    `names` maps each trigram that identifies a family to that family's row index.
    """

    families: tuple[str, ...]
    ngrams: Ngrams
    weights: np.ndarray
    template_pairs: dict[str, list[set[tuple[str, str]]]]
    template_features: np.ndarray
    names: dict[tuple[str, str, str], int]

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return class probabilities, with one row per paragraph and one column per family."""
        return np.exp(
            log_softmax(
                _compute_logits(
                    self.weights, *self.ngrams.present(tokens), len(tokens.bounds) - 1
                )
            )
        )

    def predictions(
        self, words: Sequence[str], probabilities: np.ndarray
    ) -> Iterator[tuple[str, float]]:
        """Yield each predicted family and its probability, given the class `probabilities` of the whole paragraph."""
        top_idx = probabilities.argmax()
        candidates = sorted(
            {
                top_idx,
                *(
                    self.names[trigram]
                    for trigram in _trigrams(words)
                    if trigram in self.names
                ),
            }
        )
        if len(candidates) == 1:
            yield self.families[top_idx], probabilities[top_idx]
            return
        rows, columns = self.ngrams.present(_tokenize([" ".join(words)]))
        is_neutral = ~self.template_features[candidates].any(axis=0)
        for family_idx in candidates:
            mask = (is_neutral | self.template_features[family_idx])[columns]
            [masked_probabilities] = np.exp(
                log_softmax(_compute_logits(self.weights, rows[mask], columns[mask], 1))
            )
            if family_idx in (top_idx, masked_probabilities.argmax()):
                yield self.families[family_idx], masked_probabilities[family_idx]

    def similarity(self, family: str, words: Sequence[str]) -> float:
        """Return the fraction of template bigrams found in the paragraph, for the family's best-matching template."""
        bigrams = set(pairwise(words))
        return max(
            (
                len(bigrams & template) / len(template)
                for template in self.template_pairs[family]
                if template
            ),
            default=0.0,
        )


def fit_licence_model(
    labelled: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_examples: int = 20_000,
) -> LicenceModel:
    """Fit the classifier on up to `max_examples` (`text`, `family`) rows, using template n-grams as features.

    Rows with null text are skipped. A family that is null or has no template is treated as "unknown".
    A model fitted on no examples always predicts "unknown".
    """
    valid_rows = labelled.filter(col("text").isNotNull()).select("text", "family")
    examples = (
        valid_rows.orderBy(xxhash64("text", "family")).limit(max_examples).collect()
    )
    families = (UNKNOWN, *templates)
    labels = np.array(
        [
            families.index(row.family) if row.family in templates else 0
            for row in examples
        ],
        int,
    )
    texts = pa.array([row.text for row in examples], pa.string())
    ngrams = Ngrams.of(
        _tokenize(
            [
                text
                for family_templates in templates.values()
                for text in family_templates
            ]
        )
    )

    is_holdout = np.arange(len(labels)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    train_features, holdout_features = (
        ngrams.present(tokenize_lowercase(texts.filter(mask)))
        for mask in (~is_holdout, is_holdout)
    )
    weights = _fit_weights(
        *train_features, labels[~is_holdout], (len(families), len(ngrams) + 1)
    )
    inverse_temperature, unknown_bias = _fit_calibration(
        _compute_logits(weights, *holdout_features, is_holdout.sum()),
        labels[is_holdout],
    )
    weights *= inverse_temperature
    weights[0, -1] += unknown_bias

    template_bigrams = {
        family: list(map(_bigrams, texts)) for family, texts in templates.items()
    }
    template_features = np.zeros((len(families), len(ngrams)), bool)
    for family_idx, notices in enumerate(templates.values(), 1):
        template_features[family_idx, ngrams.present(_tokenize(notices))[1]] = True
    return LicenceModel(
        families,
        ngrams,
        weights,
        template_bigrams,
        template_features,
        _find_distinctive_trigrams(templates),
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.6
) -> DataFrame:
    """Classify every paragraph of each document and add the `notices`, `licences` and `licence` columns.

    `notices` has one entry per family predicted in a paragraph whose top class is not "unknown": the `paragraph`
    index, `family`, `probability` and `similarity` to the family's templates. A notice is confirmed if its similarity
    is at least `min_similarity`. `licences` lists the confirmed families, sorted. `licence` is the family of the most
    probable confirmed notice, with ties broken by name, or "unknown" if there is none. Null or empty text has no
    notices, and duplicate rows are scanned independently.
    """
    scanned = docs.withColumn(
        "notices",
        apply_text_udf(lambda texts: _detect_notices(texts, model), _NOTICES_TYPE),
    )
    confirmed = F.filter(
        "notices", lambda notice: notice["similarity"] >= min_similarity
    )
    sort_keys = transform(
        confirmed,
        lambda notice: struct(-notice["probability"], notice["family"].alias("family")),
    )
    return scanned.withColumns(
        {
            "licences": sort_array(array_distinct(confirmed["family"])),
            "licence": coalesce(array_min(sort_keys)["family"], lit(UNKNOWN)),
        }
    )


def _detect_notices(
    texts: pa.StringArray, model: LicenceModel
) -> list[list[tuple[int, str, float, float]]]:
    paragraphs = pc.split_pattern(
        pc.replace_substring_regex(texts, _LINE_WRAP_PATTERN, r" \1"), "\n"
    )
    doc_offsets = paragraphs.offsets.to_numpy()
    tokens = tokenize_lowercase(paragraphs.flatten())
    probabilities = model.probabilities(tokens)
    notices = [[] for _ in range(len(texts))]
    for flat_idx in np.flatnonzero(probabilities.argmax(axis=1)):
        words = _expand_spdx_expressions(
            tokens.values[
                tokens.bounds[flat_idx] : tokens.bounds[flat_idx + 1]
            ].to_pylist()
        )
        doc_idx = np.searchsorted(doc_offsets, flat_idx, "right") - 1
        paragraph_idx = flat_idx - doc_offsets[doc_idx]
        for family, probability in model.predictions(words, probabilities[flat_idx]):
            notices[doc_idx].append(
                (paragraph_idx, family, probability, model.similarity(family, words))
            )
    return notices


def _expand_spdx_expressions(words: list[str]) -> list[str]:
    """Append a copy of any SPDX expression, such as "MIT OR Apache-2.0", with the SPDX tag before each licence."""
    start = next(
        (idx for idx, trigram in enumerate(_trigrams(words)) if trigram == _SPDX_TAG),
        len(words),
    )
    return words + [
        token
        for word in words[start:]
        for token in (_SPDX_TAG if word in ("or", "and") else [word])
    ]


def _find_distinctive_trigrams(
    templates: Mapping[str, Sequence[str]],
) -> dict[tuple[str, str, str], int]:
    """Map template trigrams containing a bigram unique to one family to its row index, skipping version numbers."""
    tokenized_templates = [
        [_tokenize([text]).values.to_pylist() for text in texts]
        for texts in templates.values()
    ]
    families_per_bigram = Counter(
        bigram
        for family_templates in tokenized_templates
        for bigram in {
            bigram for words in family_templates for bigram in pairwise(words)
        }
    )
    return {
        trigram: family_idx
        for family_idx, family_templates in enumerate(tokenized_templates, 1)
        for words in family_templates
        for trigram in _trigrams(words)
        if any(families_per_bigram[bigram] == 1 for bigram in pairwise(trigram))
        and sum(map(str.isdigit, trigram)) < 2
    }


def _trigrams(words: Sequence[str]) -> Iterator[tuple[str, str, str]]:
    return zip(words, words[1:], words[2:])


def _tokenize(texts: Sequence[str]) -> Tokens:
    return tokenize_lowercase(pa.array(texts, pa.string()))


def _bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(_tokenize([text]).values.to_pylist()))


def _encode_known_ngrams(
    tokens: Tokens, words: Sequence[str]
) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Return (paragraph indices, codes) for in-vocabulary words, and for bigrams of adjacent in-vocabulary words."""
    codes = lookup_vocab_indices(tokens.values, words).astype(np.int64)
    positions = np.flatnonzero(codes < len(words))
    rows = np.repeat(np.arange(len(tokens.bounds) - 1), np.diff(tokens.bounds))[
        positions
    ]
    codes = codes[positions]
    is_adjacent = (np.diff(positions) == 1) & (np.diff(rows) == 0)
    return (rows, codes), (
        rows[1:][is_adjacent],
        (codes[:-1] * len(words) + codes[1:])[is_adjacent],
    )


def _compute_logits(
    weights: np.ndarray, rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    return np.array(
        [
            np.bincount(rows, family_weights.take(columns), num_rows)
            + family_weights[-1]
            for family_weights in weights
        ]
    ).T


def _cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    log_probs = log_softmax(logits)
    one_hot = np.eye(logits.shape[1])[labels]
    return -np.vdot(one_hot, log_probs), np.exp(log_probs) - one_hot


def _fit_weights(
    rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _cross_entropy(
            _compute_logits(weights, rows, columns, len(labels)), labels
        )
        gradient = np.array(
            [
                np.bincount(columns, family_residuals.take(rows), shape[1])
                for family_residuals in residuals.T
            ],
            float,
        )
        gradient[:, -1] = residuals.sum(axis=0)
        return loss + RIDGE / 2 * np.vdot(weights, weights), gradient + RIDGE * weights

    return minimize(objective, np.zeros(shape), tolerance=1e-4)


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the inverse temperature and "unknown" bias by minimizing regularized cross-entropy on the holdout set."""
    prior_mean = np.array([1.0, 0.0])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        calibrated_logits = parameters[0] * logits
        calibrated_logits[:, 0] += parameters[1]
        loss, residuals = _cross_entropy(calibrated_logits, labels)
        delta = parameters - prior_mean
        return (
            loss + np.vdot(delta, delta) / 2,
            np.array([np.vdot(residuals, logits), residuals[:, 0].sum()]) + delta,
        )

    return minimize(objective, prior_mean)
