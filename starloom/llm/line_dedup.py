"""Remove duplicate runs of lines within and across documents, keeping the first occurrence.

Each document is encoded as a sequence of line ids. A unique line cannot be part of a repeat, so the suffix array is
built only over contiguous spans of repeated lines. Its intervals then give, for each line, the longest run starting
at that line that also occurs earlier in the corpus.
"""

from __future__ import annotations

from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.names import unique_column_name, with_struct_fields
from starloom.llm.suffix_array import (
    compute_lcp_array,
    find_longest_earlier_matches,
    build_suffix_array,
)
from starloom.llm.workers import prepare_text_workers
from starloom.operators.joins import balanced_join
from starloom.operators.numbering import number_rows, rank_with_running_total
from starloom.scratch import materialize

# The key includes a hash of the text to distinguish documents that share an id.
_DOCUMENT_KEY = ["doc_id", "variant"]


def find_repeated_runs(documents: DataFrame) -> DataFrame:
    """Return each maximal run of previously seen lines as ``doc_id, variant, first_line`` (0-based), ``lines``.

    Text is split on line feeds and lines are matched exactly, using a 128-bit digest. Occurrences are ordered by
    ``doc_id``, then ``variant`` (``xxhash64(text)``), then line number. Runs may overlap.
    """
    repeats = _find_repeat_occurrences(
        materialize(_build_repeated_line_symbols(documents))
    )
    end = F.col("at") + F.col("matched")
    flagged = repeats.withColumn(
        "maximal", end > F.lag(end, 1, 0).over(Window.partitionBy("stop").orderBy("at"))
    )
    return (
        flagged.filter("maximal")
        .select(*_DOCUMENT_KEY, "line", "matched")
        .toDF(*_DOCUMENT_KEY, "first_line", "lines")
    )


def remove_repeated_lines(
    documents: DataFrame, *, min_chars: int = 30, count_as: str = "removed_lines"
) -> DataFrame:
    """Remove repeated runs (see ``find_repeated_runs``) from each ``text`` and count the removed lines.

    To ignore coincidental matches, a run is removed only if it has at least ``min_chars`` characters or spans the
    whole text. Duplicates of a shorter line are also removed once its length times the number of other documents
    containing it reaches ``min_chars``: by default, a 20-character footer is boilerplate if it appears in three
    documents, and "Yes." if it appears in nine.

    Lengths exclude leading and trailing whitespace, so blank lines and rare short phrases are kept unless they are
    part of a longer repeat. The first occurrence of a line is always kept. All rows are returned, with the count in
    ``count_as`` and other columns unchanged; a later duplicate of an entire document gets an empty text. Texts are
    never truncated. Null or empty texts and rows with a null ``doc_id`` are unchanged. Rows with the same ``doc_id``
    and ``text`` are treated as one document and get the same result. Empty input produces empty output.
    """

    def remove_runs_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
        results = [
            _remove_runs(text.as_py(), doc_runs or [], min_chars)
            for text, doc_runs in zip(texts, runs.to_pylist())
        ]
        return pa.array(results, pa.struct({"text": texts.type, "removed": pa.int32()}))

    prepare_text_workers(documents.sparkSession)
    key_col = unique_column_name(documents, "key")
    runs_col = unique_column_name(documents, "runs")
    symbols = materialize(_build_repeated_line_symbols(documents))
    doc_counts = symbols.groupBy("symbol").agg(
        F.count_distinct(*_DOCUMENT_KEY).alias("holders")
    )
    repeats = balanced_join(_find_repeat_occurrences(symbols), doc_counts, "symbol")
    sorted_runs = F.sort_array(
        F.collect_list(F.array("line", "matched", "holders"))
    ).alias(runs_col)
    runs_by_doc = repeats.groupBy(F.struct(*_DOCUMENT_KEY).alias(key_col)).agg(
        sorted_runs
    )
    text = F.col("text").cast("string")
    doc_key = F.struct(F.col("doc_id"), F.xxhash64(text).alias("variant"))
    result = F.arrow_udf(remove_runs_batch, "text string, removed int")(text, runs_col)
    joined = balanced_join(
        documents.withColumn(key_col, doc_key), runs_by_doc, key_col, "left"
    )
    return with_struct_fields(
        joined, result, {"text": "text", "removed": count_as}
    ).drop(key_col, runs_col)


def _build_repeated_line_symbols(documents: DataFrame) -> DataFrame:
    """Build the symbol table of lines that occur more than once, with their document key and ``line`` number."""
    text = F.col("text").cast("string")
    texts = documents.select(
        "doc_id", F.xxhash64(text).alias("variant"), text.alias("text")
    ).dropna()
    lines = texts.select(
        *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    lines = materialize(
        lines.select(*_DOCUMENT_KEY, "line", F.unhex(F.md5("content")).alias("digest"))
    )

    repeated_digests = rank_with_running_total(
        lines.groupBy("digest").count().filter("count > 1"), ["digest"], "count"
    )
    line_ids = repeated_digests.select(
        "digest", (F.col("running_total") - F.col("count")).alias("symbol")
    )
    symbols = balanced_join(lines, line_ids, "digest").drop("digest").distinct()

    desc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy(F.desc("line"))
    is_span_end = ~F.lag("line").over(desc_window).eqNullSafe(F.col("line") + 1)
    symbols = symbols.withColumn("last", F.when(is_span_end, F.col("line")))
    symbols = symbols.withColumn(
        "last",
        F.min("last").over(desc_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    numbered = number_rows(symbols, [*_DOCUMENT_KEY, "line"], "at", start=0)
    return numbered.withColumn(
        "stop", F.col("at") + F.col("last") - F.col("line") + 1
    ).drop("last")


def _find_repeat_occurrences(symbols: DataFrame) -> DataFrame:
    """Return previously seen symbols, with the length (``matched``) of the longest earlier match starting at each."""
    symbol_count = symbols.count()
    lcp_array = compute_lcp_array(build_suffix_array(symbols, symbol_count), symbols)
    return (
        find_longest_earlier_matches(lcp_array, symbol_count)
        .filter("matched > 0")
        .join(symbols, "at")
    )


def _remove_runs(
    text: str | None, runs: list[list[int]], min_chars: int
) -> tuple[str | None, int]:
    """Return the deduplicated text and the number of lines removed.

    ``runs`` is a sorted list of ``[first line, line count, number of documents containing the first line]``.
    """
    if not runs or not text:
        return text, 0
    lines = text.split("\n")
    chars_before = list(accumulate((len(line.strip()) for line in lines), initial=0))
    keep_mask = []
    for start, line_count, doc_count in runs:
        keep_mask += [True] * (start - len(keep_mask))
        if (
            line_count == len(lines)
            or chars_before[start + line_count] - chars_before[start] >= min_chars
        ):
            keep_mask += [False] * (start + line_count - len(keep_mask))
        elif len(lines[start].strip()) * (doc_count - 1) >= min_chars:
            keep_mask += [False] * (start + 1 - len(keep_mask))
    keep_mask += [True] * (len(lines) - len(keep_mask))
    return "\n".join(compress(lines, keep_mask)), keep_mask.count(False)
