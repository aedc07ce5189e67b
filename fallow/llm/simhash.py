"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and exact vantage-point tree search.

Fingerprints are deduplicated first, so any number of exact duplicates becomes a single point. The top
of the tree is built from a sample and routes all points to overlapping shards; tasks build the subtrees.
The sample only affects shard balance, not the resulting groups.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, shiftrightunsigned, struct, xxhash64
from xxhash import xxh64_intdigest

from fallow.llm.batches import apply_text_udf
from fallow.llm.frames import document_key, filter_documents_by_keys, salted_join
from fallow.llm.vantage import Metric, Tree, find_component_roots
from fallow.operators.graphs import connected_components
from fallow.storage.scratch import materialize, materialize_and_count
from fallow.storage.shipping import ship_library

HASH_SEED = 42
SAMPLE_PER_SHARD = 128
MIN_SAMPLE_PER_SHARD = 16

_SHINGLES_PER_BLOCK = 2**15


def compute_simhash(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of `text` as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, including duplicates. A text shorter than a shingle counts as one
    shingle, and a null or blank text has a fingerprint of zero.
    """

    def simhash_batch(texts: pa.StringArray) -> list[int]:
        return [
            _simhash_text(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    return apply_text_udf(simhash_batch, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 32_768,
    max_sample_size: int = 250_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints at most `max_distance` bits apart.

    The output has one row per input row, including duplicates. Null and blank texts form one group.
    Null ids sort last.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between linked fingerprints.
        shard_size: Approximate number of distinct fingerprints each task searches. Shards exceed this
            only when `max_sample_size` is too small to produce enough boundaries.
        max_sample_size: Maximum number of fingerprints sampled to compute shard boundaries.

    Returns:
        A DataFrame with `document` (the document key), `doc_id`, `fingerprint`, `keeper` (the key of the
        group's canonical document, the one with the smallest id) and `component_id` (that id).
    """
    fingerprints_df = materialize(
        docs.select(
            document_key().alias("document"),
            compute_simhash(shingle_words).alias("fingerprint"),
        )
    )
    distinct_df, num_distinct = materialize_and_count(
        fingerprints_df.groupBy("fingerprint").agg(_min_document_key("document"))
    )
    sample_fraction = min(
        SAMPLE_PER_SHARD / shard_size, max_sample_size / max(num_distinct, 1)
    )
    points_df = distinct_df.select("fingerprint")
    sample_df = points_df.filter(
        shiftrightunsigned(xxhash64("fingerprint"), 1) < sample_fraction * 2.0**63
    )
    sample = _to_unsigned_fingerprints(
        sample_df.orderBy("fingerprint").limit(max_sample_size).toArrow()
    )
    edges_df = _find_spanning_edges(
        points_df,
        sample,
        max(MIN_SAMPLE_PER_SHARD, sample_fraction * shard_size),
        max_distance,
    )

    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    clustered_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    canonical_df = clustered_df.groupBy("component").agg(
        _min_document_key("document").alias("keeper")
    )
    mapping_df = salted_join(
        clustered_df, canonical_df, "component", spread_by="fingerprint"
    ).select("fingerprint", "keeper")
    return salted_join(
        fingerprints_df, mapping_df, "fingerprint", spread_by="document"
    ).select(
        "document",
        "document.doc_id",
        "fingerprint",
        "keeper",
        col("keeper.doc_id").alias("component_id"),
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one unmodified row for the canonical document of each group from `find_near_duplicate_groups`."""
    row_counts_df = materialize(groups.groupBy("document", "keeper").count())
    is_canonical = col("document") == col("keeper")
    is_duplicated = col("count") > 1
    unique_df = filter_documents_by_keys(
        docs,
        row_counts_df.filter(~is_canonical | is_duplicated).select("document"),
        "left_anti",
    )
    duplicate_keys_df = row_counts_df.filter(is_canonical & is_duplicated).select(
        "document"
    )
    if duplicate_keys_df.isEmpty():
        return unique_df
    return unique_df.union(
        filter_documents_by_keys(docs, duplicate_keys_df, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _simhash_text(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _min_document_key(key_col: str) -> Column:
    """Return an aggregate that selects the document key with the smallest id, with nulls last."""
    return F.min(struct(col(key_col)["doc_id"].isNull(), key_col))[key_col].alias(
        key_col
    )


def _to_unsigned_fingerprints(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _find_spanning_edges(
    points_df: DataFrame, sample: np.ndarray, leaf_size: float, max_distance: int
) -> DataFrame:
    """Return edges that span the components of the near-duplicate graph, at most one per point per shard."""
    ship_library(points_df.sparkSession)
    routing_tree = Tree.grow(sample, Metric(max_distance), leaf_size)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids, members = zip(
                *routing_tree.route(_to_unsigned_fingerprints(batch))
            )
            row_shard_ids = np.repeat(shard_ids, list(map(len, members)))
            yield pa.record_batch(
                {
                    "shard": row_shard_ids,
                    "fingerprint": np.concatenate(members).view(np.int64),
                }
            )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        members = np.sort(_to_unsigned_fingerprints(shard))
        roots = find_component_roots(
            members, routing_tree.metric_of(shard["shard"][0].as_py())
        )
        is_non_root = members != roots
        return pa.table(
            {
                "source": members[is_non_root].view(np.int64),
                "target": roots[is_non_root].view(np.int64),
            }
        )

    sharded_df = points_df.mapInArrow(route_to_shards, "shard long, fingerprint long")
    return sharded_df.groupBy("shard").applyInArrow(
        find_shard_edges, "source long, target long"
    )
