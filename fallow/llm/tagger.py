"""PII tagger that runs a conditional random field (CRF) over the word shapes in each line.

Words are split on whitespace. A word's features are its shape (letters map to `x` or `X`, digits to `9`)
and whether it is a cue word, plus the same features for the two words on either side. No other lexical
features are used, so a trained model contains none of the PII in its training data.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from string import ascii_letters, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fallow.llm.batches import (
    to_code_points,
    lookup_vocab_indices,
    from_utf8_buffer,
    unicode_categories,
)
from fallow.llm.crf import Chains, negative_log_likelihood, viterbi
from fallow.llm.fitting import minimize

# Words that signal PII, appear in obfuscated email addresses, or signal a non-sensitive number.
CUE_WORDS = """
    mr mrs ms dr prof herr frau mme sra name dear regards
    phone tel call fax mobile ssn security iban card ip email at dot
    token key secret password bearer
    version order isbn commit checksum
""".split()

CONTEXT_WINDOW = 2
RIDGE = 0.3
OUTSIDE_TAG = "O"

_BOUNDARY_TOKEN = "\0"
_TEXT_SEPARATOR = f"\n{_BOUNDARY_TOKEN}" * CONTEXT_WINDOW + "\n"
_LEADING_PUNCTUATION = punctuation.replace("+", "").replace("(", "")


class Span(NamedTuple):
    """A PII entity covering the code point offsets from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class WordBatch:
    """Concatenated words of texts padded with boundary tokens. Words with the same shape and cue share a type."""

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = to_code_points(_TEXT_SEPARATOR.join(["", *texts, ""]))
        self._shapes = _build_char_shape_table().take(code_points)
        is_word_char = (self._shapes != ord(" ")) & (self._shapes != ord("\n"))
        self.starts = np.flatnonzero(is_word_char & np.append(True, ~is_word_char[:-1]))
        self.text_starts = np.cumsum([0, *map(len, texts)]) + len(
            _TEXT_SEPARATOR
        ) * np.arange(1, len(texts) + 2)
        line_starts = np.unique(
            np.searchsorted(self.starts, np.flatnonzero(self._shapes == ord("\n")))
        )
        self.lines = Chains(np.append(0, line_starts[:-1]), len(self.starts))

        shapes = from_utf8_buffer(self._shapes, self.starts).dictionary_encode()
        letters = from_utf8_buffer(
            _build_ascii_lowercase_table().take(code_points, mode="clip"), self.starts
        )
        cues = lookup_vocab_indices(pc.ascii_trim_whitespace(letters), CUE_WORDS)
        types = pa.array(
            shapes.indices.to_numpy().astype(np.int64) * (len(CUE_WORDS) + 1) + cues
        ).dictionary_encode()
        shape_names = shapes.dictionary.to_pylist()
        cue_names = [*CUE_WORDS, ""]
        pairs = (
            divmod(type_code, len(cue_names))
            for type_code in types.dictionary.to_pylist()
        )
        self.features_of_type = [
            _extract_features(shape_names[shape].rstrip(), cue_names[cue])
            for shape, cue in pairs
        ]
        # Word type ids at each position of the context window, from left to right.
        self.types_around = [
            np.roll(types.indices.to_numpy(), -shift)
            for shift in range(-CONTEXT_WINDOW, CONTEXT_WINDOW + 1)
        ]

    def extent(self, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the start and end offsets of a word range, excluding surrounding punctuation."""
        shape = (
            self._shapes[self.starts[first_word] : self.starts[last_word + 1]]
            .tobytes()
            .decode()
        )
        shape = shape.rstrip().rstrip(punctuation)
        stripped = shape.lstrip(
            _LEADING_PUNCTUATION if ")" in shape else _LEADING_PUNCTUATION + "("
        )
        end = int(self.starts[first_word]) + len(shape)
        return end - len(stripped), end


@dataclass(frozen=True)
class Tagger:
    """CRF that tags words as outside ("O"), single-word span ("U-kind"), beginning ("B-kind") or inside ("I-kind").

    `weights` is indexed by context position, feature and tag.
    """

    tags: tuple[str, ...]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> "Tagger":
        """Train a tagger by maximizing the L2-regularized likelihood of each text's labeled spans."""
        words = WordBatch(texts)
        true_tags = _spans_to_tags(words, spans)
        tags = (OUTSIDE_TAG, *sorted(set(true_tags) - {OUTSIDE_TAG}))
        labels = np.array(list(map(tags.index, true_tags)))
        features = {
            name: idx
            for idx, name in enumerate(sorted(set().union(*words.features_of_type)))
        }
        feature_matrix = np.zeros((len(words.features_of_type), len(features)))
        np.put_along_axis(
            feature_matrix, _lookup_feature_indices(words, features), 1, axis=1
        )

        def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (
                parameters[len(tags) + 1 :].reshape(-1, len(features), len(tags)),
                parameters[: len(tags) + 1],
            )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = unpack(parameters)
            emissions = _compute_emissions(words, feature_matrix @ weights)
            loss, emission_grad, transition_grad = negative_log_likelihood(
                words.lines, emissions, transitions, labels
            )
            tag_grads = emission_grad.T.copy()
            type_grad = np.array(
                [
                    [np.bincount(types, grad) for grad in tag_grads]
                    for types in words.types_around
                ]
            )
            weight_grad = (type_grad @ feature_matrix).transpose(0, 2, 1)
            penalty = RIDGE / 2 * np.vdot(parameters, parameters)
            return (
                loss + penalty,
                np.vstack([transition_grad, *weight_grad]) + RIDGE * parameters,
            )

        initial_params = np.zeros(
            (len(tags) + 1 + len(words.types_around) * len(features), len(tags))
        )
        return cls(
            tags,
            features,
            *unpack(
                minimize(objective, initial_params, steps=100, tolerance=1e-5).astype(
                    np.float32
                )
            ),
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, independently of the other texts in the batch."""
        words = WordBatch(texts)
        feature_indices = _lookup_feature_indices(words, self.features)
        weights = np.pad(self.weights, ((0, 0), (0, 1), (0, 0)))
        type_scores = sum(weights[:, column] for column in feature_indices.T)
        spans = [[] for _ in texts]
        for kind, first_word, last_word in self._runs(
            viterbi(
                words.lines, _compute_emissions(words, type_scores), self.transitions
            )
        ):
            text_idx = (
                int(
                    np.searchsorted(
                        words.text_starts, words.starts[first_word], "right"
                    )
                )
                - 1
            )
            text_start = int(words.text_starts[text_idx])
            if 0 <= text_idx < len(texts) and words.starts[
                last_word
            ] < text_start + len(texts[text_idx]):
                start, end = words.extent(first_word, last_word)
                if start < end:
                    spans[text_idx].append(
                        Span(kind, start - text_start, end - text_start)
                    )
        return spans

    def _runs(self, tag_ids: np.ndarray) -> Iterator[tuple[str, int, int]]:
        run = None
        for word_idx in np.flatnonzero(tag_ids).tolist():
            prefix, kind = self.tags[tag_ids[word_idx]].split("-", 1)
            if run and prefix == "I" and (run[0], run[2]) == (kind, word_idx - 1):
                run = kind, run[1], word_idx
                continue
            if run:
                yield run
            run = kind, word_idx, word_idx
        if run:
            yield run


def _spans_to_tags(words: WordBatch, spans: Sequence[Sequence[Span]]) -> list[str]:
    tags = [OUTSIDE_TAG] * len(words.starts)
    for text_start, text_spans in zip(words.text_starts, spans):
        for kind, start, end in text_spans:
            first_word = np.searchsorted(words.starts, text_start + start, "right") - 1
            num_inside = (
                np.searchsorted(words.starts, text_start + end) - first_word - 1
            )
            tags[first_word : first_word + num_inside + 1] = [
                f"{'B' if num_inside else 'U'}-{kind}",
                *[f"I-{kind}"] * num_inside,
            ]
    return tags


def _lookup_feature_indices(words: WordBatch, features: dict[str, int]) -> np.ndarray:
    """Return the feature indices for each word type. Features unseen in training map to `len(features)`."""
    return np.array(
        [
            [features.get(name, len(features)) for name in names]
            for names in words.features_of_type
        ]
    )


def _compute_emissions(words: WordBatch, type_scores: np.ndarray) -> np.ndarray:
    emissions = np.zeros((len(words.starts), type_scores.shape[2]), type_scores.dtype)
    for scores, types in zip(type_scores, words.types_around, strict=True):
        emissions += scores.take(types, axis=0)
    return emissions


@lru_cache(maxsize=2**14)
def _extract_features(shape: str, cue: str) -> tuple[str, ...]:
    core = shape.strip(punctuation)
    leading_punct, _, trailing_punct = (
        shape.partition(core) if core else (shape, "", "")
    )
    short_shape = re.sub(r"(.)\1+", r"\1", core)
    num_digits = core.count("9")
    symbols = re.sub("[xX9]", "", core)
    return (
        f"cue={cue}",
        f"outline={short_shape[:8]}",
        f"start={core[:3] if num_digits else ''}",
        f"number={core[:24] if num_digits + len(symbols) == len(core) else ''}",
        f"classes={''.join(sorted(set(short_shape)))}",
        f"marks={symbols[:4]}",
        f"at={'@' in symbols}",
        f"length={len(core).bit_length()}",
        f"digits={min(num_digits, 20)}",
        f"changes={len(short_shape).bit_length()}",
        f"opening={leading_punct[-1:]}",
        f"closing={trailing_punct[:1]}",
    )


@cache
def _build_char_shape_table() -> np.ndarray:
    categories = unicode_categories()
    shapes = np.full(len(categories), ord("'"), np.uint8)
    for prefix, shape in (
        (b"L", "x"),
        (b"M", "x"),
        (b"Lu", "X"),
        (b"N", "9"),
        (b"Z", " "),
        (b"Cc", " "),
    ):
        shapes[categories.astype(f"S{len(prefix)}") == prefix] = ord(shape)
    preserved_chars = to_code_points(punctuation + "\n" + _BOUNDARY_TOKEN)
    shapes[preserved_chars] = preserved_chars
    return shapes


@cache
def _build_ascii_lowercase_table() -> np.ndarray:
    """Build an ASCII lookup table that maps letters to lowercase and all other characters to a space."""
    return np.array(
        [
            ord(chr(code).lower() if chr(code) in ascii_letters else " ")
            for code in range(128)
        ],
        np.uint8,
    )
