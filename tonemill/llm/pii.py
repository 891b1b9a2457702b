"""PII detection and redaction using patterns and a skip-chain conditional random field (CRF).

Patterns detect fixed-format PII. The CRF adds context-dependent entities (names, personal numbers
and secrets) and labels all their mentions in a document consistently. Each document's graph is
contained in a single row, so no shuffle is needed.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    substring,
)

from tonemill.llm.batches import with_kernel_columns
from tonemill.llm.frames import bounded_sample, unique_column_name
from tonemill.llm.pii_examples import generate_synthetic_examples
from tonemill.llm.pii_patterns import Span, find_pattern_spans
from tonemill.llm.skip_chain import SkipChainModel

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def fit_annotated(
    annotated: DataFrame, max_examples: int = 5_000, max_characters: int = 5_000
) -> SkipChainModel:
    """Train on ``text`` labelled with ``spans`` of any kind. Null spans are treated as empty.

    Samples at most ``max_examples`` texts from those with up to ``max_characters`` characters.
    """
    eligible = annotated.select("text", "spans").filter(
        F.length("text") <= max_characters
    )
    rows = bounded_sample(eligible, ["text"], max_examples).collect()
    return SkipChainModel.fit(
        [
            (text, [Span(s.kind, s.start, s.end) for s in spans or ()])
            for text, spans in rows
        ]
    )


def fit_unannotated(
    docs: DataFrame,
    n_examples: int = 1_500,
    passage_characters: int = 300,
    text: str = "text",
) -> SkipChainModel:
    """Train on synthetic entities injected into ``n_examples`` passages sampled across the corpus.

    The passages provide in-domain background text. If there are none, the model is trained on
    synthetic text only.
    """
    texts = docs.select(make_valid_utf8(text).alias("text")).fillna("")
    n_offsets = greatest(F.length("text") - passage_characters + 1, lit(1))
    passage = substring("text", pmod(F.hash("text"), n_offsets) + 1, passage_characters)
    sample = bounded_sample(texts, ["text"], n_examples).select(passage)
    return SkipChainModel.fit(
        generate_synthetic_examples([row[0] for row in sample.collect()], n_examples)
    )


def _replace_spans(
    text: str, spans: list[Span], replacement_fn: Callable[[str, int], str]
) -> str:
    """Merge overlapping spans and replace each with ``replacement_fn(kind, length)``."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    parts, cursor = [], 0
    for kind, start, end in merged:
        parts += [text[cursor:start], replacement_fn(kind, end - start)]
        cursor = end
    return "".join([*parts, text[cursor:]])


def _find_adjacent_numbers(text: str, spans: list[Span]) -> Iterator[Span]:
    """Yield numbers that pass validation only after an adjacent span is masked."""
    while spans:
        text = _replace_spans(text, spans, lambda kind, length: "\0" * length)
        spans = [span._replace(kind="number") for span in find_pattern_spans(text)]
        yield from spans


def _detect_spans(
    texts: list[bytes], model: SkipChainModel, confidence: float
) -> tuple[list[str], list[list[Span]]]:
    """Return the decoded texts and, for each, its pattern matches plus additional model spans."""
    decoded = [text.decode(errors="replace") for text in texts]
    results = []
    for text, predicted in zip(
        decoded, model.spans([t.encode() for t in decoded], confidence)
    ):
        matches = find_pattern_spans(text)
        starts = [span.start for span in matches]
        max_end = [0, *accumulate((span.end for span in matches), max)]
        extra = [
            span
            for span in predicted
            if span.end > max_end[bisect_right(starts, span.start)]
        ]
        extra += _find_adjacent_numbers(text, matches + extra)
        results.append(sorted(matches + extra, key=lambda span: span.start))
    return decoded, results


def find_personal_data(
    docs: DataFrame, model: SkipChainModel, confidence: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add the PII ``spans`` of each full text, with ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. All pattern matches (email, ip, card, phone) are included. Model
    predictions with probability of at least ``confidence`` are added unless a pattern match already
    covers them. A match found only after masking an adjacent span is added as a ``number``. Spans
    are sorted by start; on ties, pattern matches come first, in the order above.

    Null or empty text has no spans. Rows are scanned independently, so duplicates are preserved and
    empty input gives empty output. An existing ``spans`` column is overwritten.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_kernel_columns(
        docs,
        text,
        lambda texts: _detect_spans(texts, bc_model.value, confidence)[1:],
        f"spans {SPANS_SCHEMA}",
    )


def _placeholder(kind: str, length: int) -> str:
    return f"[{kind.upper()}]"


def redact(
    docs: DataFrame,
    model: SkipChainModel,
    confidence: float = 0.7,
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. No pattern matches
    remain after redaction. Texts without PII (including null and empty ones) and the row count are
    unchanged. If ``length`` names a column, it is updated to the new length of each redacted text.
    All other columns are unchanged.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(model)

    def redact_batch(texts: list[bytes]) -> list[list[str | None]]:
        detections = zip(*_detect_spans(texts, bc_model.value, confidence), strict=True)
        return [
            [
                _replace_spans(doc, spans, _placeholder) if spans else None
                for doc, spans in detections
            ]
        ]

    redacted_col = unique_column_name(docs, "changed")
    redacted_df = with_kernel_columns(
        docs, text, redact_batch, f"{redacted_col} string"
    )
    if length:
        redacted_df = redacted_df.withColumn(
            length, coalesce(F.length(redacted_col), length)
        )
    return redacted_df.withColumn(text, coalesce(redacted_col, text)).drop(redacted_col)
