"""Queries that run each operator with its production settings on a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang), ``embeddings`` (vec_id, embedding) and ``benchmark``
(item_id, text), each stored as ``<name>.parquet``. Tokenizer files are loaded from ``TOKENIZER_DIR`` by default.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import find_leaks, split_question_and_answer
from starloom.llm.language import identify_languages, train_language_model
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.packing import pack_documents
from starloom.llm.sharding import shard_documents
from starloom.llm.simhash import find_near_duplicate_groups
from starloom.llm.token_store import write_token_store
from starloom.llm.tokens import DocumentTokenizer
from starloom.llm.top_k import top_inner_products
from starloom.scratch import scratch_path

STORAGE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"

# Brute-force equivalent of ``find_nearest_embeddings`` in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM usable asked JOIN usable other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def table_path(corpus_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the corpus directory."""
    return f"{corpus_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table from the corpus directory."""
    return spark.read.parquet(table_path(corpus_dir, name))


def load_tokenizer(
    spark: SparkSession, name: str, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    """Load the named tokenizer file, using id 0 as the end-of-document token."""
    return DocumentTokenizer.from_file(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name, end_id=0
    )


def deduplicate_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, and the number of lines removed."""
    return remove_repeated_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def predict_document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are excluded from training, marked ``held_out``."""
    documents = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def find_nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 100, find the top 10 other vectors by fixed-point inner product."""
    fixed_point = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(1024 * x)),
    )
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", fixed_point.alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def find_near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of leaked items, and maximum score and overlaps."""
    items = split_question_and_answer(read_table(spark, corpus_dir, "benchmark"))
    annotated = find_leaks(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"), items
    )
    metrics = (
        F.array_max(f"leaks.{name}").alias(name)
        for name in ("score", "question_overlap", "answer_overlap")
    )
    num_leaks = F.size("leaks")
    return annotated.select(
        "doc_id",
        (num_leaks > 0).alias("contaminated"),
        num_leaks.alias("leaked_items"),
        *metrics,
    )


def store_token_ids(
    spark: SparkSession,
    corpus_dir: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ``output_path``, then read back and return each document's location and checksum."""
    tokenizer = load_tokenizer(spark, STORAGE_VOCABULARY, tokenizer_dir)
    documents = read_table(spark, corpus_dir, "documents")
    return write_token_store(
        documents, tokenizer, output_path or scratch_path(spark, "tokens")
    ).checksums()


def assign_document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts where capacity allows."""
    sharded = shard_documents(read_table(spark, corpus_dir, "documents"), shards=16)
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def pack_corpus(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens and return each piece's sequence and offset."""
    tokenizer = load_tokenizer(spark, PACKING_VOCABULARY, tokenizer_dir)
    return pack_documents(
        read_table(spark, corpus_dir, "documents"), tokenizer, capacity=2048
    )
