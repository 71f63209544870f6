"""Detect training documents that are contaminated with test set items.

Items are indexed with BM25, and every passage of every document is a query. An item is retrieved if it meets a lower
bound on the score of any leak of that item, so retrieval has no false negatives. Since BM25 ignores word order, each
candidate is then verified by the passage's n-gram overlap with its question and answer. The corpus is never shuffled.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starloom.llm.arrays import (
    flatten_lists,
    concat_ranges,
    find_runs,
    split_text_batch,
)
from starloom.llm.bm25 import BlockMaxIndex
from starloom.llm.names import unique_column_name
from starloom.llm.words import CODES_TYPE, WordCoder
from starloom.llm.workers import prepare_text_workers
from starloom.operators.joins import balanced_join
from starloom.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"
# Scripts written without spaces are tokenized into one term per character.
_TERM_PATTERN = regex.compile(
    r"(?V1)[[\p{L}\p{N}\p{M}]--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]]+|[\p{L}\p{N}]"
)
_K1, _B = 1.2, 0.75
_MIN_STRIDE = 96
_UNKNOWN_TERM_ID = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# An item's lower bound and its scores are summed in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a passage is a leak of a test item.

    Matching n-grams of ``run_words`` words must cover at least ``min_words`` words and a ``min_overlap`` fraction of
    the question, the answer or both combined. A shorter item must match in full. An item that fits in a single
    n-gram can match by chance, so it must also make up most of the text.

    Regardless of item length, a match of ``verbatim_words`` consecutive words is also a leak, as are matching n-grams
    that cover ``scattered_words`` words of both the item and the passage.
    """

    min_overlap: float = 0.5
    min_words: int = 10
    run_words: int = 4
    verbatim_words: int = 13
    scattered_words: int = 20

    def words_needed(self, length: int) -> int:
        """Return how many words of a question, answer or item of this length must match to meet the overlap rule."""
        return max(1, self.min_words, ceil(self.min_overlap * length))


def split_question_and_answer(items: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``. The answer is the last sentence or line, if there are several."""
    text = F.regexp_replace("text", r"(?<!\s)\s+\z", "")
    prefix = F.regexp_extract(text, r"(?s)\A(.*(?:[.?!]\s|\n))", 1)
    question = F.when(prefix == "", text).otherwise(prefix)
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    name: str = "leaks",
    words_per_index: int = 2_000_000,
) -> DataFrame:
    """Add an array column with ``item_id, score, question_overlap, answer_overlap`` for each item found in ``text``.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Matching ignores case and punctuation. Passages
    overlap by the longest item's length, so a copy at any position fits within one passage; the best match is reported.
    A test set larger than ``words_per_index`` words is broadcast in shards of about that size, one per corpus pass,
    which does not change the result. ``score`` is the passage's BM25 score normalized by the item's self-score.

    Rows are processed independently, so duplicate rows and nulls in other columns are preserved, and only a column
    called ``name`` is overwritten. Null or empty texts have no leaks, items without words never match, and duplicate
    items are deduplicated. Either DataFrame may be empty.
    """
    spark = documents.sparkSession
    prepare_text_workers(spark)
    tokenize_udf = F.arrow_udf(_tokenize_texts, "array<string>")
    token_columns = (
        tokenize_udf(F.col(column).cast("string")).alias(column)
        for column in ("question", "answer")
    )
    tokenized_items = materialize(
        items.select(F.col("item_id").cast("bigint"), *token_columns).distinct()
    )
    tokenized_items = tokenized_items.withColumn(
        "length", F.size("question") + F.size("answer")
    ).where("length > 0")
    num_items, total_words, max_item_length = tokenized_items.agg(
        F.count("*"), F.sum("length"), F.max("length")
    ).first()

    result = documents.withColumn(name, F.array().cast(_LEAKS_SCHEMA))
    if not num_items:
        return result
    num_shards = -(-total_words // words_per_index)
    weighted_items = materialize(
        _with_bm25_postings(tokenized_items, num_items, total_words / num_items)
    )
    for shard_id in range(num_shards):
        shard = weighted_items.where(
            F.pmod("item", F.lit(num_shards)) == shard_id
        ).toArrow()
        matcher = spark.sparkContext.broadcast(
            _LeakMatcher(shard, max_item_length, rule)
        )
        result = result.withColumn(
            name, F.sort_array(F.concat(name, _build_leaks_column(matcher)))
        )
        if shard_id < num_shards - 1:
            result = materialize(result)
            matcher.destroy()
    return result


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a test item, leaving the other rows unchanged."""
    leaks_column = unique_column_name(documents, "leaks")
    return (
        find_leaks(documents, items, rule, name=leaks_column)
        .where(F.size(leaks_column) == 0)
        .drop(leaks_column)
    )


def _terms(text: str) -> list[str]:
    return _TERM_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def _tokenize_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_terms(text or "") for text in texts.to_pylist()], pa.list_(pa.string())
    )


def _with_bm25_postings(
    items: DataFrame, num_items: int, mean_length: float
) -> DataFrame:
    """Add a ``postings`` column of each item's distinct terms and BM25 weights, using statistics over all items."""
    items = items.withColumn(
        "item", F.xxhash64("item_id", "question", F.size("question"), "answer")
    )
    item_terms = items.select(
        "item", "length", F.explode(F.concat("question", "answer")).alias("term")
    )
    postings = item_terms.groupBy("item", "length", "term").agg(
        F.count("*").alias("tf")
    )
    postings = balanced_join(
        postings, postings.groupBy("term").agg(F.count("*").alias("df")), "term"
    )
    idf = F.log1p((num_items - F.col("df") + 0.5) / (F.col("df") + 0.5))
    tf_saturation = (
        F.col("tf")
        * (_K1 + 1)
        / (F.col("tf") + _K1 * (1 - _B + _B * F.col("length") / mean_length))
    )
    sorted_postings = F.sort_array(
        F.collect_list(F.struct("term", (idf * tf_saturation).alias("weight")))
    )
    return items.join(
        postings.groupBy("item").agg(sorted_postings.alias("postings")), "item"
    )


def _build_leaks_column(matcher: Broadcast) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))

    def match(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                leaks
                for batch in split_text_batch(texts)
                for leaks in matcher.value.match(texts[batch])
            ],
            arrow_type,
        )

    return F.arrow_udf(match, _LEAKS_SCHEMA)(F.col("text").cast("string"))


def _ngram_overlap_mask(
    terms: list[int], other_terms: list[int], run: int
) -> list[bool]:
    """Return a mask of the terms covered by an n-gram of length ``run`` that also occurs in ``other_terms``."""
    other_ngrams = set(zip(*(other_terms[offset:] for offset in range(run))))
    mask = [False] * len(terms)
    for start, ngram in enumerate(zip(*(terms[offset:] for offset in range(run)))):
        if ngram in other_ngrams:
            mask[start : start + run] = [True] * run
    return mask


def _hash_ngrams(terms: np.ndarray, run: int) -> np.ndarray:
    """Return the hash of each n-gram of length ``run``, indexed by start position."""
    hashes = np.zeros(max(0, len(terms) - run + 1), np.uint64)
    for offset in range(run):
        hashes += terms[offset : offset + len(hashes)].astype(np.uint32)
        hashes *= _HASH_MULTIPLIER
    return hashes


class _NgramHashSet:
    """Hashes of all n-grams in the given items. An item shorter than ``ngram_size`` is treated as a single n-gram."""

    def __init__(self, items: list[np.ndarray], ngram_size: int) -> None:
        ngram_sizes = [min(ngram_size, len(terms)) for terms in items]
        self._lengths = set(ngram_sizes)
        self._hashes = np.unique(
            np.concatenate(
                [np.zeros(0, np.uint64), *map(_hash_ngrams, items, ngram_sizes)]
            )
        )
        # Prefilter with a sparse bitmap of hash prefixes so that most n-grams skip the binary search.
        prefix_bits = len(self._hashes).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._taken = np.zeros(1 << prefix_bits, bool)
        self._taken[self._hashes >> self._shift] = True

    def cover(self, terms: np.ndarray) -> np.ndarray:
        """Return a mask of the terms covered by an n-gram in the set. Hash collisions only cause false positives."""
        mask = np.zeros(len(terms), bool)
        for ngram_size in self._lengths:
            hashes = _hash_ngrams(terms, ngram_size)
            starts = np.flatnonzero(self._taken[hashes >> self._shift])
            nearest_hashes = self._hashes.take(
                np.searchsorted(self._hashes, hashes[starts]), mode="clip"
            )
            starts = starts[nearest_hashes == hashes[starts]]
            for offset in range(ngram_size):
                mask[starts + offset] = True
        return mask


class _LeakMatcher:
    """BM25 index over a shard of test items, plus their term sequences for verifying retrieved candidates."""

    def __init__(self, items: pa.Table, max_item_length: int, rule: LeakRule) -> None:
        # Items of similar length have similar impacts, so sorting by length keeps block upper bounds tight.
        items = items.sort_by([("length", "ascending"), ("item", "ascending")])
        postings = pc.list_flatten(items["postings"]).combine_chunks()
        item_indices = np.repeat(
            np.arange(len(items)), pc.list_value_length(items["postings"]).to_numpy()
        )
        terms = postings.field("term").dictionary_encode()
        weights = postings.field("weight").to_numpy()
        self._terms = terms.indices.to_numpy()
        self._shares = weights / np.bincount(item_indices, weights)[item_indices]
        self._first_posting = np.searchsorted(item_indices, np.arange(len(items) + 1))
        self._numbers = {
            term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())
        }
        self._parts = [
            self._numbered(items[column]) for column in ("question", "answer")
        ]
        self._item_ids = items["item_id"].to_pylist()
        self._rule = rule
        self._stride = max(_MIN_STRIDE, max_item_length)
        self._width = self._stride + max_item_length - 1

        min_ngram_size = min(rule.run_words, rule.verbatim_words)
        self._runs = _NgramHashSet(
            [np.concatenate(self._words_of(index)) for index in range(len(items))],
            min_ngram_size,
        )
        # Normalize impacts by each item's minimum leak score so that one threshold applies to all items.
        min_scores = np.array([self._least_score(index) for index in range(len(items))])
        self._index = BlockMaxIndex(
            self._terms, item_indices, self._shares / min_scores[item_indices]
        )

    def _numbered(self, term_lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        terms, offsets = flatten_lists(term_lists)
        return np.array([self._numbers[term] for term in terms], np.int32), offsets

    def _words_of(self, item_index: int) -> list[np.ndarray]:
        return [
            terms[offsets[item_index] : offsets[item_index + 1]]
            for terms, offsets in self._parts
        ]

    def _shares_of(self, item_index: int) -> dict[int, float]:
        postings = slice(*self._first_posting[item_index : item_index + 2])
        return dict(
            zip(self._terms[postings].tolist(), self._shares[postings].tolist())
        )

    def _least_score(self, item_index: int) -> float:
        """Return a lower bound on the score of the matched terms in any passage that ``_verify`` accepts.

        Each term's weight is split evenly across its occurrences, and the bound assumes the lowest-weighted ones match.
        """
        question, answer = (part.tolist() for part in self._words_of(item_index))
        term_weights = self._shares_of(item_index)
        term_counts = Counter(question + answer)
        rule = self._rule
        weights = [term_weights[term] / term_counts[term] for term in question + answer]
        part_weights = weights[: len(question)], weights[len(question) :], weights
        thresholds = [(part, rule.words_needed(len(part))) for part in part_weights]
        thresholds.append((weights, min(rule.verbatim_words, rule.scattered_words)))
        return min(
            (
                sum(sorted(part)[:min_words])
                for part, min_words in thresholds
                if min_words <= len(part)
            ),
            default=1.0,
        )

    @cached_property
    def _coder(self) -> WordCoder:
        def encode_words(words: list[str]) -> pa.ListArray:
            return pa.array(
                [
                    [term_to_id.get(term, _UNKNOWN_TERM_ID) for term in _terms(word)]
                    for word in words
                ],
                CODES_TYPE,
            )

        term_to_id = self._numbers
        return WordCoder(encode_words, capacity=200_000)

    def match(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leaks found in each text."""
        terms, offsets = self._coder.encode(texts)
        passage_counts = 1 + np.maximum(
            0, -(-(np.diff(offsets) - self._width) // self._stride)
        )
        text_indices = np.repeat(np.arange(len(texts)), passage_counts)
        starts = offsets[text_indices] + self._stride * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        stops = np.minimum(starts + self._width, offsets[text_indices + 1])

        best_matches = [{} for _ in range(len(texts))]
        for passage_index, item_index, _ in self._index.search(
            *self._queries(terms, starts, stops), 1 - _ROUNDING_TOLERANCE
        ):
            passage = terms[starts[passage_index] : stops[passage_index]].tolist()
            if overlaps := self._verify(passage, item_index):
                matches, unique_terms = best_matches[text_indices[passage_index]], set(
                    passage
                )
                score = sum(
                    weight
                    for term, weight in self._shares_of(item_index).items()
                    if term in unique_terms
                )
                matches[item_index] = max(
                    matches.get(item_index, ()), (overlaps, round(score, 6))
                )
        return [
            [
                (self._item_ids[index], score, *ratios)
                for index, (ratios, score) in matches.items()
            ]
            for matches in best_matches
        ]

    def _queries(
        self, terms: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (passage, term) pairs, skipping terms outside any item n-gram since they cannot match."""
        candidate_positions = np.flatnonzero(
            self._runs.cover(terms) & (terms != _UNKNOWN_TERM_ID)
        )
        offsets = np.searchsorted(candidate_positions, starts)
        sizes = np.searchsorted(candidate_positions, stops) - offsets
        pairs = np.sort(
            np.repeat(np.arange(len(starts)) << 32, sizes)
            | terms[candidate_positions][concat_ranges(offsets, sizes)]
        )
        pairs = pairs[find_runs(pairs)[0]]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _verify(
        self, passage: list[int], item_index: int
    ) -> tuple[float, float] | None:
        """Return the question and answer overlap ratios if the passage is a leak of the item, otherwise None."""
        question, answer = (part.tolist() for part in self._words_of(item_index))
        item_terms, rule = question + answer, self._rule
        ngram_size = min(rule.run_words, len(item_terms))
        mask = _ngram_overlap_mask(item_terms, passage, ngram_size)
        part_masks = mask[: len(question)], mask[len(question) :]
        thresholds = (
            (part, rule.words_needed(len(part))) for part in (*part_masks, mask)
        )
        is_long_enough = len(item_terms) > min(rule.run_words, len(passage) / 2)
        if (
            any(sum(part) >= min_words for part, min_words in thresholds)
            or (is_long_enough and all(mask))
            or min(sum(mask), sum(_ngram_overlap_mask(passage, item_terms, ngram_size)))
            >= rule.scattered_words
            or any(_ngram_overlap_mask(item_terms, passage, rule.verbatim_words))
        ):
            return tuple(sum(part) / max(len(part), 1) for part in part_masks)
        return None
