"""Score document toxicity from clauses matched by a finite-state grammar.

Labeled data is used to learn additional insult words and stems in any language, and to calibrate a
document's clause scores into a probability. Scoring requires no shuffle.
"""

from dataclasses import dataclass, field, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    least,
    left,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    when,
    xxhash64,
)

from fallow.llm.abuse_grammar import PUNCTUATION, LEXICON, TokenClass, score_clauses
from fallow.llm.batches import (
    tokenize_lowercase,
    apply_text_udf,
    lookup_vocab_indices,
    with_struct_fields,
)
from fallow.llm.fitting import minimize, sigmoid
from fallow.llm.frames import (
    balanced_sample,
    get_shuffle_partitions,
    materialize_for_join,
    get_unique_column_name,
)
from fallow.storage.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7, 8)

# An insult must be at least this many times as frequent in toxic documents as in clean ones.
MIN_RATE_RATIO = 8

# A learned insult's strength increases with that ratio and reaches 0.5 at this value.
HALF_STRENGTH_RATIO = 20

# Prior for the number of insults in a vocabulary.
EXPECTED_INSULTS = 30

# Cap on a term's independent occurrences per text, since a text tends to repeat its topic words.
USES_PER_TEXT = 2

# Prior logistic coefficients: one plain insult in a short text is toxic, a negated one is not.
DEFAULT_CURVE = (1.5, 2.0, 0.0)

# Avoids log(0) for texts with no matches.
_MIN_EVIDENCE = 0.05
_SHORT_TEXT_TOKENS = 100

_RESULT_TYPE = "n_tokens long, n_clauses long, evidence double, score double"


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult words and stems with their strengths, and the logistic regression coefficients."""

    insults: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = DEFAULT_CURVE

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        tokens = tokenize_lowercase(
            pc.replace_substring_regex(texts, "[“”„«»]", '"'), PUNCTUATION
        )
        encoded_tokens = tokens.values.dictionary_encode()
        classes, strengths = (
            values.take(encoded_tokens.indices)
            for values in self._look_up(encoded_tokens.dictionary)
        )
        # Every match contains an INSULT or HARM token, so texts without one can be skipped.
        triggers = np.flatnonzero(
            (classes == TokenClass.INSULT) | (classes == TokenClass.HARM)
        )
        n_clauses = np.zeros(len(texts), np.int64)
        evidence = np.zeros(len(texts))
        for text_idx in np.unique(
            np.searchsorted(tokens.bounds, triggers, "right") - 1
        ):
            token_slice = slice(tokens.bounds[text_idx], tokens.bounds[text_idx + 1])
            scores = list(
                score_clauses(
                    classes[token_slice].tolist(), strengths[token_slice].tolist()
                )
            )
            n_clauses[text_idx], evidence[text_idx] = len(scores), sum(scores)
        n_tokens = np.diff(tokens.bounds)
        score = sigmoid(
            (_build_curve_features(evidence, n_tokens) * self.curve).sum(axis=1)
        )
        columns = {
            "n_tokens": n_tokens,
            "n_clauses": n_clauses,
            "evidence": evidence,
            "score": score,
        }
        return pa.record_batch(columns).to_struct_array()

    def _look_up(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and strength. The grammar lexicon takes precedence, then learned words, then stems."""
        lexicon = {
            word: (TokenClass.INSULT, strength)
            for word, strength in self.insults.items()
        }
        lexicon |= {
            word: (token_class, 1.0)
            for token_class, members in LEXICON.items()
            for word in members
        }
        classes, strengths = np.array([*lexicon.values(), (TokenClass.OTHER, 0.0)])[
            lookup_vocab_indices(words, list(lexicon))
        ].T
        is_unknown = classes == TokenClass.OTHER
        stem_strengths = np.array([*self.stems.values(), 0.0])
        for length in set(map(len, self.stems)):
            matched_strengths = stem_strengths[
                lookup_vocab_indices(
                    pc.utf8_slice_codeunits(words, 0, length), list(self.stems)
                )
            ]
            strengths = np.maximum(strengths, matched_strengths * is_unknown)
        return (
            np.where(is_unknown & (strengths > 0), TokenClass.INSULT, classes).astype(
                np.uint8
            ),
            strengths,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit a model on documents whose `doc_id` has a `toxic` label of 0 or 1. Conflicting labels resolve to 1.

    If either class has no examples, return the default model, which uses only the built-in grammar.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        labels: DataFrame with `doc_id` and `toxic` columns. Rows with a null or no matching document are skipped.
        max_documents: Maximum number of training documents, sampled evenly from both classes. Each class is
            reweighted to its full label count, so score calibration does not depend on the sample size.
        max_terms: Maximum number of insults and, separately, of stems to learn. The most significant are selected.
    """
    valid_labels_df = labels.filter(col("toxic").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    deduped_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled_labels_df = materialize_for_join(
        balanced_sample(deduped_labels_df, "toxic", max_documents)
    )
    labeled_df = (
        docs.select("doc_id", "text")
        .join(sampled_labels_df, "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    train_df = materialize(labeled_df.repartition(get_shuffle_partitions(docs)))

    word_stats_df = materialize(_compute_word_statistics(train_df))
    toxic_count, clean_count, vocab_size = word_stats_df.agg(
        F.sum("toxic_uses"), F.sum("clean_uses"), count("*")
    ).first()
    if not toxic_count or not clean_count:
        return ToxicityModel()
    insults = _select_significant_terms(
        word_stats_df, toxic_count / clean_count, vocab_size, max_terms
    )
    stems = _select_significant_terms(
        _compute_stem_statistics(word_stats_df, insults),
        toxic_count / clean_count,
        vocab_size,
        max_terms,
    )
    model = ToxicityModel(insults, stems)

    scored_df = score_toxicity(train_df, model).select(
        xxhash64("text").alias("order"), "evidence", "n_tokens", "toxic"
    )
    sample = scored_df.orderBy("order", "toxic").limit(max_documents).toArrow()
    features = _build_curve_features(
        sample["evidence"].to_numpy(), sample["n_tokens"].to_numpy()
    )
    is_toxic = sample["toxic"].to_numpy()
    label_counts = dict(deduped_labels_df.groupBy("toxic").count().collect())
    sample_weights = np.where(
        is_toxic, label_counts[True], label_counts[False]
    ) / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    return replace(model, curve=_fit_curve(features, is_toxic, sample_weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `n_tokens`, `n_clauses` (matches), `evidence` (summed clause scores) and `score` (0 to 1) for each full text.

    Null and empty texts are scored as having no matches. Duplicate rows are scored independently.
    """
    return with_struct_fields(docs, apply_text_udf(model, _RESULT_TYPE))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the unmodified rows whose toxicity score is below the threshold."""
    result_col = get_unique_column_name(docs, "toxicity")
    scored_df = docs.withColumn(result_col, apply_text_udf(model, _RESULT_TYPE))
    return scored_df.filter(col(result_col)["score"] < threshold).drop(result_col)


def _hash_to_bitmask(*columns: Column | str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), F.hash(*columns).bitwiseAND(63)
    )


def _compute_word_statistics(train_df: DataFrame) -> DataFrame:
    """Compute each `term`'s count per label, and 64-bit sketches of its contexts per label and of its toxic texts."""
    tokenized_df = train_df.select(
        "toxic",
        _hash_to_bitmask("text").alias("text_bit"),
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias("words"),
    )
    occurrences_df = tokenized_df.select(
        "*", posexplode_outer("words").alias("place", "term")
    ).filter(col("term").isNotNull())
    context_bit = _hash_to_bitmask(
        get("words", col("place") - 1), get("words", col("place") + 1)
    )
    is_toxic = col("toxic")
    return occurrences_df.groupBy("term").agg(
        count_if(is_toxic).alias("toxic_uses"),
        count_if(~is_toxic).alias("clean_uses"),
        bit_or(when(is_toxic, context_bit).otherwise(0)).alias("toxic_contexts"),
        bit_or(when(~is_toxic, context_bit).otherwise(0)).alias("clean_contexts"),
        bit_or(when(is_toxic, col("text_bit")).otherwise(0)).alias("toxic_texts"),
    )


def _compute_stem_statistics(words: DataFrame, insults: dict[str, float]) -> DataFrame:
    """Aggregate word statistics by stem, excluding learned insults, to pool words too rare to learn individually."""
    insults_df = words.sparkSession.createDataFrame(
        pa.table({"term": pa.array(list(insults), pa.string())})
    )
    stems = array_distinct(
        array(*(left("term", lit(length)) for length in STEM_LENGTHS))
    )
    return (
        words.filter(F.length("term") >= min(STEM_LENGTHS))
        .join(broadcast(insults_df), "term", "left_anti")
        .withColumn("term", explode(stems))
        .groupBy("term")
        .agg(
            *(F.sum(column).alias(column) for column in ("toxic_uses", "clean_uses")),
            *(
                bit_or(column).alias(column)
                for column in ("toxic_contexts", "clean_contexts", "toxic_texts")
            ),
        )
    )


def _estimate_distinct_count(total_count: Column | str, sketch_col: str) -> Column:
    """Estimate cardinality by linear counting, falling back to `total_count` when the sketch is nearly saturated."""
    set_bits = bit_count(sketch_col)
    return least(
        total_count, when(set_bits < 60, F.round(-64 * F.log(1 - set_bits / 64)))
    )


def _select_significant_terms(
    stats_df: DataFrame, base_odds: float, vocab_size: int, limit: int
) -> dict[str, float]:
    """Return the strength of each term more likely an insult than a chance association, given the vocabulary size.

    Occurrences count as independent only to the extent that both their contexts and their texts differ,
    so rare words in a heavily duplicated toxic text are not misclassified as insults.
    """
    toxic_count = _estimate_distinct_count("toxic_uses", "toxic_contexts")
    clean_count = _estimate_distinct_count("clean_uses", "clean_contexts")
    support = least(
        toxic_count,
        USES_PER_TEXT * _estimate_distinct_count(toxic_count, "toxic_texts"),
    )
    candidates_df = stats_df.filter("toxic_uses > 0").withColumns(
        {"odds": toxic_count / (clean_count + 0.01), "support": support}
    )

    odds = col("odds")
    toxic_rate = odds / (1 + odds)
    base_rate = base_odds / (1 + base_odds)
    log_likelihood_ratio = col("support") * (
        F.log(toxic_rate / base_rate) + F.log((1 - toxic_rate) / (1 - base_rate)) / odds
    )
    insult_log_odds = log_likelihood_ratio - log(
        max(vocab_size / EXPECTED_INSULTS, EXPECTED_INSULTS)
    )
    strength = (
        odds / (odds + HALF_STRENGTH_RATIO * base_odds) / (1 + exp(-insult_log_odds))
    )
    significant_df = candidates_df.filter(
        (odds >= MIN_RATE_RATIO * base_odds) & (insult_log_odds >= 0)
    )
    return dict(
        significant_df.orderBy(insult_log_odds.desc(), "term")
        .limit(limit)
        .select("term", strength)
        .collect()
    )


def _build_curve_features(evidence: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Build intercept, log evidence and log length features. Length lets the model discount isolated matches in long texts."""
    log_length = np.log1p(n_tokens / _SHORT_TEXT_TOKENS)
    return np.column_stack(
        [np.ones(len(evidence)), np.log(evidence + _MIN_EVIDENCE), log_length]
    )


def _fit_curve(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a weighted logistic regression, L2-regularized toward `DEFAULT_CURVE` to avoid overfitting small label sets."""
    prior = np.array(DEFAULT_CURVE)

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        delta = coefficients - prior
        loss = (
            np.vdot(sample_weights, np.logaddexp(0, logits) - labels * logits)
            + np.vdot(delta, delta) / 2
        )
        return loss, features.T @ (sample_weights * (sigmoid(logits) - labels)) + delta

    return tuple(minimize(objective, prior).tolist())
