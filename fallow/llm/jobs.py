"""Jobs that run each corpus operator with production settings on a folder with one NAME.parquet per table.

Each job returns a flat report with large outputs replaced by digests, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    zeroifnull,
)

from fallow.llm import (
    chat,
    decontamination,
    language,
    licences,
    neighbours,
    packing,
    pii,
    sharding,
    simhash,
    toxicity,
)
from fallow.llm.digests import compute_ordered_digests
from fallow.llm.licence_texts import generate_labelled_paragraphs
from fallow.llm.pii_examples import generate_labelled_examples

NUM_SHARDS = 8
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with `benchmark`, the matched items and the contamination flag."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("item_ids")).alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted language. A quarter are `held_out` of training to measure accuracy."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of each document's PII pattern matches, plus all `spans` as kind:start:end."""
    findings = pii.find_personal_data(
        read_table(spark, folder, "documents"),
        pii.fit_tagger(generate_labelled_examples(spark)),
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    kinds = pattern_spans["kind"]
    return findings.select(
        "doc_id",
        *(
            (_array_size(kinds) - _array_size(array_remove(kinds, kind))).alias(
                f"n_{kind}"
            )
            for kind in pii.PATTERNS
        ),
        _sha256(_format_spans(pattern_spans)).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's shard and slot, balanced by bytes. Resharding moves them all, so `grown_shard` is null."""
    docs = read_table(spark, folder, "documents")
    checksummed = docs.select(
        "doc_id",
        "text",
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
    )
    return sharding.assign_shards(checksummed, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and hash each conversation's turns and targets."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    target_text = array_join("targets", "")
    parts = chat.parse_windows(chat.format_windows(turns, SEQUENCE_TOKENS)).select(
        "conv_id",
        "section",
        "window",
        "divided",
        _array_size(col("turns")).alias("n_turns"),
        array_join(lines, "").alias("turns"),
        length(target_text).cast("long").alias("loss_chars"),
        target_text.alias("loss"),
        length("text").cast("long").alias("formatted_chars"),
    )
    text_cols = ["turns", "loss"]
    sum_cols = ["n_turns", "loss_chars", "formatted_chars"]
    digests = compute_ordered_digests(
        parts, "conv_id", ["section", "window"], "divided", text_cols, sum_cols
    )
    return digests.withColumnsRenamed({name: f"{name}_sha256" for name in text_cols})


def packing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = packing.chunk_documents(
        read_table(spark, folder, "documents"), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the five nearest neighbours in `embeddings` for each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, NUM_NEIGHBOURS)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence, confirmed licence families and top classifier scores, confirmed or not."""
    model = licences.fit_licence_model(generate_labelled_paragraphs(spark))
    return licences.scan_licences(read_table(spark, folder, "documents"), model).select(
        "doc_id",
        "licence",
        array_join("licences", ",").alias("licences"),
        _array_size(col("notices")).alias("n_notices"),
        array_max("notices.probability").alias("probability"),
        array_max("notices.similarity").alias("similarity"),
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs` and the `labels` table, holding out a third of the labels."""
    return toxicity.fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~_is_toxicity_holdout())
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score, predicted class and whether its label was `held_out` of training."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, folder)
    ).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _assign_fold(n_folds: int) -> Column:
    return zeroifnull(crc32(col("doc_id").cast("string").cast("binary"))) % n_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(3) == 1


def _array_size(array: Column) -> Column:
    return size(array).cast("long")


def _sha256(text: Column) -> Column:
    return sha2(text, 256)


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
