"""Detect and redact PII, using validated regex matches for standard formats and a trained tagger for the rest.

The regexes match email addresses, IPv4 addresses, card numbers and international phone numbers. The
tagger covers what they miss, such as obfuscated addresses, local phone numbers, names and credentials.
Both run as narrow transformations and need no shuffle.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, xxhash64

from fallow.llm.batches import apply_text_udf
from fallow.llm.frames import get_unique_column_name
from fallow.llm.tagger import Span, Tagger

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

# (kind, start, end, by_pattern), where `by_pattern` is True for regex matches and False for tagger predictions.
Finding = tuple[str, int, int, bool]


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_valid_ipv4(match: re.Match) -> bool:
    return all(
        octet.lstrip("0").zfill(3) <= "255" and len(octet.lstrip("0")) <= 3
        for octet in match[0].split(".")
    )


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The regex and match validator for each PII kind. To avoid rescanning long character runs, the email regex
# consumes a local part even if no domain follows, and the IP regex only matches from the start of a digit run.
PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
        lambda match: bool(match[1]),
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_valid_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}

_KIND_ORDER = {kind: idx for idx, kind in enumerate(PATTERNS)}


def fit_tagger(labelled: DataFrame, max_examples: int = 5000) -> Tagger:
    """Train a tagger on up to `max_examples` rows, each with a short `text` and its `spans` (`kind`, `start`, `end`).

    Rows with null text are skipped, as are spans that have a null field or are out of bounds.
    A tagger trained without any spans detects nothing.
    """
    examples = labelled.filter(col("text").isNotNull()).select(
        "text", F.filter("spans", _is_valid_span).alias("spans")
    )
    rows = examples.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    spans = [
        [Span(span.kind, span.start, span.end) for span in row.spans or ()]
        for row in rows
    ]
    return Tagger.train([row.text for row in rows], spans)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a `spans` column of detected PII: `kind`, `start` and `end` (code point offsets), and `by_pattern`.

    Spans may overlap and are sorted by start, then by kind with regex kinds first. A tagger span is dropped if
    it is fully covered by valid regex matches or by matches of the same kind that failed validation. Null or
    empty text has no spans, and duplicate rows are processed independently.
    """
    return docs.withColumn(
        "spans",
        apply_text_udf(
            lambda texts: list(_detect_pii(texts.to_pylist(), tagger)), SPANS_TYPE
        ),
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder such as "[EMAIL]".

    Overlapping spans are merged and take the first span's kind. Rows with null text or no spans are returned unchanged.
    """

    def redact_batch(batch: pa.StringArray) -> list[str | None]:
        texts = batch.to_pylist()
        return [
            _redact_text(text, findings) if findings else None
            for text, findings in zip(texts, _detect_pii(texts, tagger))
        ]

    redacted_col = get_unique_column_name(docs, "changed")
    redacted_docs = docs.withColumn(
        redacted_col, apply_text_udf(redact_batch, "string")
    )
    return redacted_docs.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def find_pattern_matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Yield (span, is_valid) for each regex match. Matches never span lines, so most lines can skip the email regex."""
    if not any(character in text for character in "@0123456789"):
        return
    line_offset = 0
    for line in text.split("\n"):
        for kind, (pattern, validator) in PATTERNS.items():
            if kind != "email" or "@" in line:
                for match in pattern.finditer(line):
                    yield Span(
                        kind, line_offset + match.start(), line_offset + match.end()
                    ), validator(match)
        line_offset += len(line) + 1


def _is_valid_span(span: Column) -> Column:
    return (
        span["kind"].isNotNull()
        & span["start"].between(0, span["end"] - 1)
        & (span["end"] <= length("text"))
    )


def _detect_pii(texts: Sequence[str], tagger: Tagger) -> Iterator[list[Finding]]:
    for text, tagger_spans in zip(texts, tagger.tag(texts), strict=True):
        matches = list(find_pattern_matches(text))
        findings = [(*span, True) for span, is_valid in matches if is_valid]
        for kind in {span.kind for span in tagger_spans}:
            regex_mask = bytearray(len(text))
            for span, is_valid in matches:
                if is_valid or span.kind == kind:
                    regex_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            findings += [
                (*span, False)
                for span in tagger_spans
                if span.kind == kind and 0 in regex_mask[span.start : span.end]
            ]
        yield sorted(
            findings,
            key=lambda finding: (
                finding[1],
                _KIND_ORDER.get(finding[0], len(PATTERNS)),
                finding,
            ),
        )


def _redact_text(text: str, findings: Sequence[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
