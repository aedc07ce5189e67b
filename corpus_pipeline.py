"""Pipeline that turns raw documents into packed training sequences using the `fallow.llm` operators.

Each stage takes the previous stage's output and the directory containing the other tables. All stages but
the last preserve their input columns. Null and empty texts are processed like any other, except that they
all count as near duplicates of each other. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from fallow.llm import decontamination, jobs, packing, pii, simhash, toxicity
from fallow.llm.frames import get_unique_column_name
from fallow.llm.pii_examples import generate_labelled_examples
from fallow.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by the grammar model trained on the `labels` table."""
    return toxicity.remove_toxic(
        docs, jobs.train_toxicity_model(spark, docs, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each SimHash group."""
    return simhash.deduplicate_by_group(
        docs, simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap passages from the `benchmark` table."""
    contamination_df = decontamination.find_contamination(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_contaminated_documents(docs, contamination_df)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`, if present, where the text length changes."""
    original_length_col = get_unique_column_name(docs, "length")
    redacted_length = length("text")
    with_length_df = docs.withColumn(original_length_col, length("text"))
    redacted_df = pii.redact_personal_data(
        with_length_df, pii.fit_tagger(generate_labelled_examples(spark))
    )
    if "n_chars" in docs.columns:
        redacted_df = redacted_df.withColumn(
            "n_chars",
            when(
                redacted_length != col(original_length_col), redacted_length
            ).otherwise(col("n_chars")),
        )
    return redacted_df.drop(original_length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a training sequence."""
    chunks_df = packing.chunk_documents(
        docs, jobs.SEQUENCE_TOKENS, jobs.END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(chunks_df, jobs.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage for the next stage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
