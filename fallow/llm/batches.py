"""Work on many texts at once inside a task, in batches of bounded size."""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from fallow.llm.frames import get_unique_column_name
from fallow.storage.shipping import ship_library

# A task's working arrays are a few dozen times this size, or that of the longest text.
BATCH_BYTES = 2**20
BATCH_ROWS = 512

# Takes texts without nulls and gives one value for each.
BatchFunction = Callable[[pa.StringArray], Sequence | pa.Array]

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def apply_text_udf(
    function: BatchFunction,
    result: str,
    text: Column | str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a batch function, whose values have the type `result`, to whole texts. Null counts as empty."""
    ship_library(SparkSession.active())
    result_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(result_type)

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            for batch in _split_into_batches(texts, batch_bytes):
                yield pa.array(
                    function(batch.fill_null("").cast(pa.string())), arrow_type
                )

    # The mark keeps the optimizer from copying the call into every filter and field that uses its value.
    return arrow_udf(apply, result_type).asNondeterministic()(text)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition's rows, in their order, through a generator of rows of the schema."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(row for batch in batches for row in batch.to_pylist())
        while some := list(islice(results, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(some, arrow_schema)

    return rows.mapInArrow(apply, schema)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = get_unique_column_name(docs, "fields")
    packed = docs.withColumn(name, struct)
    return packed.withColumns(
        {field: packed[name][field] for field in packed.schema[name].dataType.names}
    ).drop(name)


class Tokens(NamedTuple):
    """The tokens of several texts, end to end. Those of text `i` are `bounds[i]` up to `bounds[i + 1]`."""

    values: pa.StringArray
    bounds: np.ndarray


def tokenize_lowercase(texts: pa.StringArray, marks: str = "") -> Tokens:
    """Runs of letters and digits in lower case, and each of the ASCII `marks` as a token of its own."""
    plain = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = to_utf8_buffer(plain)
    in_word = _IS_WORD_BYTE.take(data)
    kept = (_IS_WORD_BYTE | np.isin(np.arange(256), list(marks.encode()))).take(data)
    after_word = np.concatenate([[False], in_word])
    after_word[offsets] = False
    opens = kept & ~(in_word & after_word[:-1])
    values = from_utf8_buffer(data[kept], np.flatnonzero(opens[kept]))
    return Tokens(values, np.searchsorted(np.flatnonzero(opens), offsets))


def to_utf8_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """View the texts' bytes end to end. With them come the offsets at which each text starts, and the last ends."""
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])[offsets[0] :],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, starts: np.ndarray) -> pa.StringArray:
    """View UTF-8 bytes as the strings that run from each start to the next."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lookup_vocab_indices(values: pa.Array, vocabulary: Sequence[str]) -> np.ndarray:
    """Each value's place in the vocabulary. All other values share the place after its end."""
    return (
        pc.index_in(values, pa.array(vocabulary, pa.string()))
        .fill_null(len(vocabulary))
        .to_numpy()
    )


def to_code_points(text: str) -> np.ndarray:
    """One number for each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def unicode_categories() -> np.ndarray:
    """The general category of every code point, such as b"Lu"."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )


def _split_into_batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    batch_of_text = (np.cumsum(sizes) - sizes) // batch_bytes
    for first, end in pairwise(
        [*np.flatnonzero(np.diff(batch_of_text, prepend=-1)), len(texts)]
    ):
        yield texts[first:end]
