"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but the last preserve
the input columns. See each operator for how it handles nulls, duplicate rows and empty tables.

When run as a script, it writes the sequences' token ids to a target directory and resumes any interrupted run there.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.files import fingerprint
from starloom.llm.decontamination import drop_contaminated, split_question_and_answer
from starloom.llm.language import filter_by_language_score, train_language_model
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.names import unique_column_name
from starloom.llm.packing import assemble_sequences, pack_documents
from starloom.llm.queries import (
    PACKING_VOCABULARY,
    load_tokenizer,
    read_table,
    table_path,
)
from starloom.llm.simhash import drop_near_duplicates
from starloom.scratch import scratch_path, scratch_scope
from starloom.session import build_session
from starloom.warehouse.store import Warehouse

SEQUENCE_TOKENS = 2048


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages learned from the ``lang`` labels."""
    return filter_by_language_score(docs, train_language_model(docs), min_score=0.5)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Update ``n_chars`` and drop documents left blank."""
    removed_count_col = unique_column_name(docs, "removed_lines")
    deduped_df = remove_repeated_lines(docs, count_as=removed_count_col)
    is_changed = F.col(removed_count_col) > 0
    if "n_chars" in docs.columns:
        char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_changed, char_count).otherwise(F.col("n_chars"))
        )
    return deduped_df.filter(~is_changed | F.col("text").rlike(r"\S")).drop(
        removed_count_col
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (SimHash Hamming distance of at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs, split_question_and_answer(read_table(spark, sf_dir, "benchmark"))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens."""
    return pack_documents(
        docs, load_tokenizer(spark, PACKING_VOCABULARY), SEQUENCE_TOKENS
    )


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack like ``pack_into_sequences``, but return the sequences: ``sequence_id, ids, doc_ids, offsets``."""
    tokenizer = load_tokenizer(spark, PACKING_VOCABULARY)
    return assemble_sequences(
        pack_documents(docs, tokenizer, SEQUENCE_TOKENS, with_ids=True)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def build_training_set(
    spark: SparkSession, corpus_dir: str, target: str
) -> dict[str, int]:
    """Write each stage's output and the ``sequences`` table to a warehouse at ``target``. Return their row counts.

    Each table is committed with a fingerprint of its input files, and a rerun skips tables whose inputs are unchanged.
    An interrupted run therefore loses only the stage in progress, and a new benchmark reruns only the last two stages.
    """
    warehouse = Warehouse(spark, target)
    docs = read_table(spark, corpus_dir, "documents")
    row_counts = {}
    source_fingerprint = fingerprint(spark, [table_path(corpus_dir, "documents")])
    for name, stage in [*STAGES[:-1], ("sequences", fill_sequences)]:
        if stage is drop_benchmark_leaks:
            source_fingerprint += fingerprint(
                spark, [table_path(corpus_dir, "benchmark")]
            )
        with scratch_scope(spark), warehouse.draft() as draft:
            if draft.notes(name).get("sources") != source_fingerprint:
                draft.replace(name, stage(spark, docs, corpus_dir))
                draft.note(
                    name, sources=source_fingerprint, rows=draft.read(name).count()
                )
        docs, row_counts[name] = draft.read(name), draft.notes(name)["rows"]
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    """Build a training set and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument(
        "target", help="where the results go; a run that was stopped there is continued"
    )
    options = parser.parse_args(argv)
    for name, row_count in build_training_set(
        build_session(), options.folder, options.target
    ).items():
        print(f"{name}\t{row_count}")


if __name__ == "__main__":
    main()
