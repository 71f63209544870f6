"""Encode documents as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from starloom.llm.arrays import to_list_array, flatten_lists, split_text_batch
from starloom.llm.words import CODES_TYPE, WordCoder
from starloom.llm.workers import prepare_text_workers

_WORDS_PER_TEXT = 64


@dataclass(frozen=True)
class DocumentTokenizer:
    """A broadcast tokenizer definition and the end-of-document id appended to every document."""

    definition: Broadcast
    end_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | Path, end_id: int = 0
    ) -> DocumentTokenizer:
        """Broadcast a tokenizer file, whose size depends only on its vocabulary. Only the driver reads the path."""
        prepare_text_workers(spark)
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them.

        A null or empty text encodes to just ``end_id``. No other special token is added and nothing is truncated.
        """
        ids, offsets = _get_encoder(self.definition.value)(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield a task's rows in chunks of bounded size, each with the token ids and offsets of its ``text``."""
        for batch in batches:
            for row_slice in split_text_batch(batch["text"]):
                yield batch[row_slice], *self.encode(batch["text"][row_slice])
        # The worker is reused, so Arrow's pool would otherwise hold memory that the rest of the executor could use.
        pa.default_memory_pool().release_unused()


def checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the CRC-32 of each list of ids, serialized as little-endian unsigned 32-bit integers."""
    uint32_ids = ids.astype("<u4")
    return pa.array(
        [
            zlib.crc32(uint32_ids[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ],
        pa.int64(),
    )


@lru_cache(maxsize=1)
def _get_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return the encoder, cached per worker process so that later tasks reuse its word cache."""
    # A task has one core, but the library would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            tokenizer.encode(text.as_py() or "", add_special_tokens=False)
            for text in texts
        )
        return flatten_lists(
            pa.array([encoding.ids for encoding in encodings], CODES_TYPE)
        )

    if _encodes_words_independently(tokenizer):
        return WordCoder(partial(_encode_words, tokenizer)).encode
    return encode_full_texts


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Return each word's token ids. Words that are safe to concatenate are encoded together to cut call overhead."""
    ids, end_offsets = [], []
    for run in _joinable_runs(words):
        encoding = tokenizer.encode("".join(run), add_special_tokens=False)
        token_starts, word_ends = [start for start, _ in encoding.offsets], accumulate(
            map(len, run)
        )
        end_offsets += (len(ids) + bisect_left(token_starts, end) for end in word_ends)
        ids += encoding.ids
    return to_list_array(np.array(ids, np.int32), np.array([0, *end_offsets]))


def _joinable_runs(words: list[str]) -> Iterator[list[str]]:
    run = words[:1]
    for previous, word in pairwise(words):
        if (
            len(run) == _WORDS_PER_TEXT
            or word[0] not in " \n"
            or previous[-1].isspace()
        ):
            yield run
            run = []
        run.append(word)
    yield run


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether encoding word by word, as split by ``WordCoder``, gives the same ids as encoding the full text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if pre_tokenizer is None or any(
        token.rstrip or re.search(r"[\s,.]", token.content) for token in added_tokens
    ):
        return False
    if isinstance(pre_tokenizer, pre_tokenizers.ByteLevel):
        return (
            pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )
    return [piece for piece, _ in pre_tokenizer.pre_tokenize_str("a b, \nc.")] == [
        "a",
        "b",
        ",",
        "c",
        ".",
    ]
