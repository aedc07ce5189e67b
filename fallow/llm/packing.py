"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

A global packing plan is computed from the histogram of piece lengths. Each piece is then assigned a position
by its rank among pieces of the same length. Token ids are stored as binary, in little-endian uint32 format.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fallow.llm.batches import apply_text_udf
from fallow.llm.complements import PackingPattern, plan_sequences
from fallow.llm.frames import (
    array_literal,
    get_shuffle_partitions,
    materialize_for_join,
    get_unique_column_name,
)
from fallow.llm.tokenizer import broadcast_encoder
from fallow.operators.skew import with_running_totals
from fallow.storage.scratch import materialize, materialize_and_count

# Salts for the same length can hash to the same task. Using many salts per task balances the load.
SALTS_PER_TASK = 32

# Larger batches have a higher proportion of repeated words, which are almost free to tokenize.
TOKENIZE_BATCH_BYTES = 2**22

# A run assigns pieces of one length with ranks in [first_rank, end_rank) to consecutive sequences, `each` per sequence.
_RUN_TYPE = pa.struct(
    dict.fromkeys(
        ["length", "first_rank", "end_rank", "each", "first_sequence", "offset"],
        pa.int64(),
    )
)


def chunk_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Null or empty text produces just `end_id`,
    and duplicate rows are chunked independently.

    Returns:
        `doc_id`, `piece` (0-based), `start` (token offset within the document), `length` and `token_ids`.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_tokens(token_ids: np.ndarray) -> list[tuple[int, int, int, bytes]]:
        ids = np.append(token_ids, np.uint32(end_id)).astype("<u4")
        bounds = pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        return [
            (piece_idx, start, end - start, ids[start:end].tobytes())
            for piece_idx, (start, end) in enumerate(bounds)
        ]

    def chunk_batch(texts: pa.StringArray) -> list[list[tuple[int, int, int, bytes]]]:
        return list(map(chunk_tokens, get_encoder().encode_batch(texts)))

    return_type = (
        "array<struct<piece: int, start: long, length: long, token_ids: binary>>"
    )
    pieces = apply_text_udf(chunk_batch, return_type, batch_bytes=TOKENIZE_BATCH_BYTES)
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset` in that sequence, leaving no gaps.

    Every row gets a unique position, including duplicates and rows with a null id. A length that is null or
    outside 1 to `capacity` raises an error. Pieces are shuffled once, and the most frequent lengths are salted
    across all tasks to avoid skew, even if their rows all share one id.
    """
    row_id_col, rank_col, run_col = (
        get_unique_column_name(pieces, name) for name in ("serial", "rank", "run")
    )
    materialized = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    length_counts = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    runs = pa.table(
        {run_col: pa.array(_runs(plan_sequences(length_counts, capacity)), _RUN_TYPE)}
    )
    ranked = _with_rank_by_length(materialized, length_counts, row_id_col, rank_col)

    run = col(run_col)
    rank_in_run = col(rank_col) - run["first_rank"]
    join_condition = (
        (col("length") == run["length"])
        & (rank_in_run >= 0)
        & (col(rank_col) < run["end_rank"])
    )
    position_exprs = {
        "sequence_id": run["first_sequence"]
        + call_function("div", rank_in_run, run["each"]),
        "offset": run["offset"] + rank_in_run % run["each"] * run["length"],
    }
    joined = ranked.join(
        broadcast(pieces.sparkSession.createDataFrame(runs)), join_condition
    )
    return joined.withColumns(position_exprs).drop(row_id_col, rank_col, run_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated `token_ids` and the `segments` for attention masking."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            transform("parts", lambda part: part.dropFields("token_ids")).alias(
                "segments"
            ),
        )
    )


def _with_rank_by_length(
    pieces: DataFrame, length_counts: dict[int, int], row_id_col: str, rank_col: str
) -> DataFrame:
    """Add a 0-based rank within each length. The number of salts per length is proportional to its frequency.

    The salt is a hash of `doc_id` and `piece`, so it is independent of input partitioning. If duplicate ids would
    give one salt more than a whole task's share of rows, the materialized row ids are hashed instead.
    """
    salt_col = get_unique_column_name(pieces, "salt")
    rows_per_salt = sum(length_counts.values()) / (
        SALTS_PER_TASK * get_shuffle_partitions(pieces)
    )
    salts_per_length = [
        1 + int(length_counts.get(length, 0) / rows_per_salt)
        for length in range(1, max(length_counts, default=0) + 1)
    ]
    num_salts = get(
        array_literal(salts_per_length, "long"), col("length").cast("int") - 1
    )
    is_skewed = col("count") > SALTS_PER_TASK * (1 + rows_per_salt)
    for hash_cols in (("doc_id", "piece"), (row_id_col,)):
        salted = pieces.withColumn(salt_col, pmod(xxhash64(*hash_cols), num_salts))
        bucket_sizes, num_skewed = materialize_and_count(
            salted.groupBy("length", salt_col).count(), is_skewed
        )
        if not num_skewed:
            break

    running_totals = with_running_totals(
        bucket_sizes,
        ["length"],
        salt_col,
        shiftright(salt_col, 5),
        up_to={rank_col: (F.sum, "count")},
    )
    rank_offsets = running_totals.select(
        "length", salt_col, (col(rank_col) - col("count")).alias(rank_col)
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", salt_col).orderBy(
                "doc_id", "piece", row_id_col
            )
        )
        - 1
    )
    joined = salted.join(materialize_for_join(rank_offsets), ["length", salt_col])
    return joined.select(pieces["*"], (col(rank_col) + rank_in_bucket).alias(rank_col))


def _runs(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    next_rank, first_sequence = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, group in groupby(lengths):
            per_sequence = len(list(group))
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * repeats, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        first_sequence += repeats
