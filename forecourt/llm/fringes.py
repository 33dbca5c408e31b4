"""Extend removed spans to the exact boundaries of the duplicate passages that contain them.

Excerpts only sample a duplicate passage, so a span built from them stops a few words short at each end. The words
around the retained copy of the outermost excerpt form its boundary context (the ``fringe`` field), and the span is
extended for as long as its own neighbouring words match that context. Preceding words are read from the reversed text,
so both boundaries use the same logic.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from forecourt.llm.tables import join_salted, row_key, write_to_staging, sanitize_text
from forecourt.llm.words import split_batches_by_size

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_CONTEXT_SCHEMA = pa.schema(
    {
        "cluster": pa.int64(),
        "demand": pa.int64(),
        "before": pa.string(),
        "after": pa.string(),
    }
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _extract_contexts(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def get_next_words(text: str, offset: int) -> str:
        return " ".join(
            word[0] for word in islice(_WORD_PATTERN.finditer(text, offset), words)
        )

    for batch in split_batches_by_size(batches):
        contexts = []
        for text, origins in zip(
            pc.ascii_lower(batch["text"]).to_pylist(), batch["origins"].to_pylist()
        ):
            reversed_text = text[::-1]
            for origin in origins:
                before = get_next_words(reversed_text, len(text) - origin["start"])
                after = get_next_words(text, origin["end"])
                contexts.append({**origin, "before": before, "after": after})
        yield pa.RecordBatch.from_pylist(contexts, _CONTEXT_SCHEMA)


def get_boundary_contexts(
    docs: DataFrame, removals: DataFrame, words: int
) -> DataFrame:
    """Return the span boundaries (``ends``) for each ``row`` of ``removals``, with ``words`` words of context each.

    ``removals`` lists the ``removed`` spans with their first and last clusters (``opener`` and ``closer``), and the
    spans of the retained clusters (``stay``). Each cluster's context is read once, however many boundaries refer to it,
    and is returned in the ``fringe`` field. A row is ``banded`` if any of its removals is.
    """
    boundaries = removals.selectExpr("row", "inline(removed)")
    boundaries = boundaries.selectExpr(
        "row",
        "start",
        "end",
        "stack(2, opener, true, closer, false) AS (cluster, opens)",
    )
    cluster_counts = boundaries.groupBy("cluster").agg(F.count("*").alias("demand"))
    origins = (
        removals.selectExpr("row", "inline(stay)")
        .groupBy("cluster")
        .agg(F.min(F.struct("row", "start", "end")).alias("at"))
        .join(cluster_counts.hint("shuffle_hash"), "cluster")
        .groupBy("at.row")
        .agg(
            F.collect_list(F.struct("cluster", "demand", "at.start", "at.end")).alias(
                "origins"
            )
        )
    )
    source_docs = docs.select(row_key().alias("row"), sanitize_text()).join(
        origins.hint("shuffle_hash"), "row"
    )
    contexts = source_docs.mapInArrow(
        partial(_extract_contexts, words), from_arrow_schema(_CONTEXT_SCHEMA)
    ).distinct()

    boundaries = join_salted(
        boundaries, write_to_staging(contexts, "fringes"), "cluster", "row"
    )
    boundaries = boundaries.selectExpr(
        "row",
        "struct(start, end, opens, IF(opens, before, after) AS fringe) AS one_end",
    )
    all_rows = boundaries.unionByName(
        removals.select("row", "banded"), allowMissingColumns=True
    )
    return all_rows.groupBy("row").agg(
        F.collect_list("one_end").alias("ends"), F.bool_or("banded").alias("banded")
    )


def _find_match_end(text: str, offset: int, context: str) -> int:
    for word, expected in zip(_WORD_PATTERN.finditer(text, offset), context.split(" ")):
        if word[0] != expected:
            break
        offset = word.end()
    return offset


def _extend_spans(text: str, boundaries: list[dict]) -> list[tuple[int, int]]:
    reversed_text, spans = text[::-1], []

    def extend_span(start: int, end: int, opens: bool, fringe: str) -> tuple[int, int]:
        if opens:
            return (
                len(text) - _find_match_end(reversed_text, len(text) - start, fringe),
                end,
            )
        return start, _find_match_end(text, end, fringe)

    for start, end in sorted(extend_span(**boundary) for boundary in boundaries):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def extended_spans_column(boundaries: Column) -> Column:
    """Extend the ``boundaries`` from ``get_boundary_contexts`` and merge them into disjoint spans of ``text``.

    Null ``boundaries`` produce an empty array.
    """

    def extend_batch(texts: pa.Array, boundary_lists: pa.Array) -> pa.Array:
        rows = zip(pc.ascii_lower(texts), boundary_lists)
        return pa.array(
            [
                _extend_spans(text.as_py(), bounds.as_py()) if text.is_valid else []
                for text, bounds in rows
            ],
            _SPANS_TYPE,
        )

    return F.arrow_udf(extend_batch, from_arrow_type(_SPANS_TYPE))(
        F.when(F.size(boundaries) > 0, sanitize_text()), boundaries
    )
