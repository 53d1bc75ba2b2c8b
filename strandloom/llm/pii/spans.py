"""Detect and redact PII in full documents. Each row is processed independently."""

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns
from strandloom.functions.lists import let, prefix_scan
from strandloom.llm.pii.model import SpanModel
from strandloom.llm.pii.patterns import BASE_HITS, CANDIDATES, KINDS, bind_text


def _spans_sql(model: SpanModel) -> str:
    """Build SQL for the strict matches in ``body`` and accepted candidates within no other span, sorted by start."""

    def to_sortable_spans(hits: str, is_added: bool) -> str:
        fields = f"hit.start, -hit.end AS longest_first, {is_added} AS added, hit.kind, hit.end"
        return f"transform({hits}, hit -> struct({fields}))"

    accepted = f"filter({CANDIDATES}, hit -> {model.accepts()})"
    return let(
        "filter(ordered, (span, i) -> NOT span.added OR i = 0 OR span.end > reached[i - 1])",
        ordered=f"sort_array(concat({to_sortable_spans(BASE_HITS, False)}, {to_sortable_spans(accepted, True)}))",
        reached=prefix_scan("ordered.end", "greatest({}, {})"),
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column of detected PII: ``kind``, ``start``, ``end`` and whether the model ``added`` the span.

    Offsets are in code points and end-exclusive. Spans are sorted in ``KINDS`` order, then by start, and may
    overlap. Null or empty text has no spans. Document ids aren't read, so null or duplicate ids have no effect.
    An existing ``spans`` column is overwritten, other columns are preserved, and empty input returns no rows.
    Even a very long text is scanned by a single task, in time linear in its length.
    """
    sorted_spans = f"sort_array(transform({_spans_sql(model)}, span -> struct(span.kind, span.start, span.end, span.added)))"
    output_span = (
        f"struct(array{KINDS!r}[span.kind] AS kind, span.start, span.end, span.added)"
    )
    return derive_columns(
        docs,
        spans=bind_text(f"transform({sorted_spans}, span -> {output_span})", "text"),
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder, of the first span's kind. Null text and text without spans are unchanged.
    """
    placeholders = tuple(f"[{kind.upper()}]" for kind in KINDS)

    def slice_text(start: str, end: str) -> str:
        return f"concat_ws('', slice(characters, {start} + 1, {end} - {start}))"

    segment = f"IF(span.start < covered[i], '', {slice_text('covered[i]', 'span.start')} || array{placeholders!r}[span.kind])"
    redacted = let(
        f"concat_ws('', transform(found, (span, i) -> {segment}), {slice_text('covered[size(found)]', 'size(characters)')})",
        characters="regexp_extract_all(body, '(?s).', 0)",
        covered=prefix_scan("array_prepend(found.end, 0)", "greatest({}, {})"),
    )
    return derive_columns(
        docs,
        text=bind_text(
            let(f"IF(size(found) = 0, text, {redacted})", found=_spans_sql(model)),
            "text",
        ),
    )
