"""Detect PII in a corpus in two passes: train on the labelers' votes, then annotate spans.

Null text is treated as empty. Each row is processed independently using only its full text, so ids
are ignored, duplicate rows get the same spans and no text is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, isnull, length, struct, when

from ledgerflow.llm.batches import map_texts
from ledgerflow.llm.pii.candidates import KINDS, find_candidates
from ledgerflow.llm.pii.labelers import Evidence, collect_evidence
from ledgerflow.llm.pii.model import SpanClassifier
from ledgerflow.llm.rows import column
from ledgerflow.llm.words import decode

MIN_PROBABILITY = 0.75

_EVIDENCE_SCHEMA = "evidence array<struct<kind: string, votes: array<tinyint>, traits: array<boolean>>>"
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, is_base: boolean, "
    "probability: double>>"
)


def fit_span_classifier(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Train the span classifier on all candidates in the corpus.

    Evidence is deduplicated within each text so that repetitive texts do not dominate. Only the
    count of each distinct value is collected to the driver. The numbers of kinds, labelers and
    features limit this to about 200,000 rows, regardless of corpus size.
    """

    def extract_distinct_evidence(text: str) -> list[Evidence]:
        return list(
            {collect_evidence(text, candidate) for candidate in find_candidates(text)}
        )

    def process_batch(texts: list[bytes]) -> list[tuple]:
        return [(extract_distinct_evidence(decode(text)),) for text in texts]

    texts_df = docs.select(column(text_col).alias("text"))
    evidence_df = map_texts(texts_df, "text", process_batch, _EVIDENCE_SCHEMA).select(
        inline("evidence")
    )
    evidence_counts = evidence_df.groupBy(*Evidence._fields).count().collect()
    return SpanClassifier.fit(
        {
            Evidence(kind, tuple(votes), tuple(features)): n
            for kind, votes, features, n in evidence_counts
        }
    )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = MIN_PROBABILITY,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``spans``, sorted by kind and start, with end-exclusive code point offsets.

    Well-formed email and IP addresses, card numbers and international phone numbers are always
    included and flagged ``is_base``. Other candidates are included if they score at least
    ``min_probability`` and overlap neither a base span nor a higher-scoring accepted span.
    """

    def process_batch(texts: list[bytes]) -> list[tuple]:
        return [
            (_detect_spans(decode(text), classifier, min_probability),)
            for text in texts
        ]

    return map_texts(docs, text_col, process_batch, _SPANS_SCHEMA)


def mask_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = MIN_PROBABILITY,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged under the first span's placeholder. ``length_col``, if present, is
    set to the new character count. Rows without spans, including null texts, are left unchanged.
    """

    def mask_text(text: str) -> str | None:
        spans = _detect_spans(text, classifier, min_probability)
        parts = []
        cursor = 0
        for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if spans else None

    def process_batch(texts: list[bytes]) -> list[tuple]:
        return [(mask_text(decode(text)),) for text in texts]

    packed_df = docs.select(
        struct("*").alias("whole_row"), column(text_col).alias("text")
    )
    original_row = masked_row = col("whole_row")
    for name, value in {text_col: col("masked"), length_col: length("masked")}.items():
        if name in docs.columns:
            masked_row = masked_row.withField(
                f"`{name}`", value.cast(docs.schema[name].dataType)
            )
    result = when(isnull("masked"), original_row).otherwise(masked_row).alias("result")
    return (
        map_texts(packed_df, "text", process_batch, "masked string")
        .select(result)
        .select("result.*")
    )


def _detect_spans(
    text: str, classifier: SpanClassifier, min_probability: float
) -> list[tuple]:
    candidates = list(find_candidates(text))
    if not candidates:
        return []
    probabilities = classifier.probabilities(
        [collect_evidence(text, candidate) for candidate in candidates]
    ).tolist()
    ranked = sorted(
        zip(candidates, probabilities), key=lambda pair: (not pair[0].is_base, -pair[1])
    )
    spans, covered_mask = [], bytearray(len(text))
    for candidate, probability in ranked:
        kind, start, end = candidate[:3]
        if candidate.is_base or (
            probability >= min_probability and covered_mask.find(1, start, end) < 0
        ):
            covered_mask[start:end] = b"\1" * (end - start)
            spans.append((kind, start, end, candidate.is_base, probability))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
