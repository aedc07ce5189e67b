"""Encode full texts as token ids using a Hugging Face `tokenizers` file."""

import json
import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fallow.llm.batches import from_utf8_buffer, to_utf8_buffer

DEFAULT_FILE = "byte_bpe_50k.json"

# Split pattern of the ByteLevel pre-tokenizer. BPE merges never cross pre-token boundaries.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LONG_RUN_LENGTH = 1024

# Lookup table of bytes that can start a UTF-8 whitespace character. There is no whitespace above U+3000.
_MAY_START_WHITE_SPACE = np.isin(
    range(256), [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()]
)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Plain byte-level BPE uses tiktoken, which computes the same ids several times faster. Encoding falls
    back to `tokenizers` for other tokenizer types, texts containing an added token, and texts with very
    long pre-tokens, on which tiktoken is slow.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = _as_tiktoken(config) if _is_plain_byte_bpe(config) else None
        can_encode_by_word = self._fast and not any(
            " " in token for token in self._added
        )
        self._token_sizes = (
            _token_sizes(config["model"]["vocab"]) if can_encode_by_word else None
        )

    def __call__(self, text: str) -> np.ndarray:
        if (
            self._fast is None
            or _has_long_run(text)
            or any(token in text for token in self._added)
        ):
            return np.array(
                self._general.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._fast.encode_to_numpy(text, disallowed_special=())

    def encode_batch(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the token ids for each text. Plain byte-level BPE encodes each distinct word once per batch."""
        if self._token_sizes is None or not len(texts):
            return list(map(self, texts.to_pylist()))
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_added_token |= np.asarray(pc.match_substring(texts, token))
        encoded = self._word_by_word(pc.if_else(has_added_token, "", texts))
        for text_idx in np.flatnonzero(has_added_token):
            encoded[text_idx] = self(texts[text_idx].as_py())
        return encoded

    def _word_by_word(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Encode texts via their concatenated distinct words. Only a text's first word could merge with the previous one."""
        data, offsets = to_utf8_buffer(texts)
        starts = _find_word_starts(data, offsets)
        words = from_utf8_buffer(data, starts).dictionary_encode()
        first_words = np.searchsorted(starts, offsets)
        distinct_data, distinct_offsets = to_utf8_buffer(words.dictionary)
        first_word_ids = np.unique(
            words.indices.take(first_words[first_words < len(words)])
        )
        ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *map(
                    self,
                    from_utf8_buffer(
                        distinct_data, distinct_offsets[first_word_ids]
                    ).to_pylist(),
                ),
            ]
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_sizes.take(ids)), distinct_offsets, "right"
        )
        encoded_words = pa.ListArray.from_arrays(token_offsets, ids).take(words.indices)
        return np.split(
            encoded_words.values.to_numpy(),
            encoded_words.offsets.to_numpy()[first_words[1:-1]],
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Read a tokenizer file (from TOKENIZER_DIR by default) and return a factory that tasks call to get the encoder.

    The file contents are broadcast, so the file only needs to exist on the driver.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    definition = spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))
    return lambda: _get_cached_encoder(definition.value)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(unsupported_options)
    ):
        return False
    merged_ids = [model["vocab"][token] for token in _get_merged_tokens(model)]
    return (
        merged_ids == sorted(set(merged_ids))
        and _build_byte_decoder().keys() <= model["vocab"].keys()
    )


def _as_tiktoken(config: dict) -> tiktoken.Encoding:
    model = config["model"]
    byte_decoder = _build_byte_decoder()
    ranks = {
        bytes(map(byte_decoder.get, token)): model["vocab"][token]
        for token in [*byte_decoder, *_get_merged_tokens(model)]
    }
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _token_sizes(vocabulary: dict[str, int]) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets that always start a pre-token: each text's start and each space followed by non-whitespace."""
    is_word_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[spaces] = ~_MAY_START_WHITE_SPACE.take(data.take(spaces + 1))
    is_word_start[offsets - 1] = False
    is_word_start[offsets] = True
    return np.flatnonzero(is_word_start[:-1])


def _get_merged_tokens(model: dict) -> list[str]:
    return ["".join(merge).replace(" ", "") for merge in model["merges"]]


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 bytes except space keep their code; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _has_long_run(text: str) -> bool:
    blocks = (
        text[end - _LONG_RUN_LENGTH : end]
        for end in range(_LONG_RUN_LENGTH, len(text) + 1, _LONG_RUN_LENGTH)
    )
    return any(" " not in block or block.isspace() for block in blocks)
