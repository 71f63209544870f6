import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm.queries import PACKING_VOCABULARY
from starloom.scratch import materialize
from starloom.warehouse.store import Warehouse
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, token_ids
from tests.runs import get_executed_plan
from tests.support import create_df

# A synthetic benchmark item, and synthetic documents with one data quality issue each.
ITEM = prose("item", 30)
PASSAGE = prose("passage", 60)
ESSAY = prose("essay", 3000)
ROWS = [
    (1, f"{prose(1, 40)}\n{PASSAGE}"),
    (2, f"{PASSAGE}\n{prose(2, 40)}"),
    (3, ESSAY),
    (4, ESSAY),
    (5, f"{ESSAY} more"),
    (6, f"{prose(6, 40)} {ITEM}"),
    (7, "404 :: 500"),
]


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def labelled_documents(spark, rows):
    return documents(spark, rows).withColumns(
        {"lang": F.when(F.col("doc_id") > 1, "en"), "n_chars": F.length("text")}
    )


def test_each_stage_drops_only_the_expected_documents(spark, folder):
    docs_df = labelled_documents(spark, ROWS + EDGE_CASE_ROWS)
    input_dtypes = docs_df.dtypes
    remaining_ids = {doc_id for doc_id, _ in ROWS + EDGE_CASE_ROWS}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, folder)
        assert get_executed_plan(result_df).count("EvalPython") <= 1
        docs_df = materialize(result_df)
        assert docs_df.dtypes == input_dtypes
        docs_by_id = {row.doc_id: row for row in docs_df.collect()}
        dropped_by_stage.append(remaining_ids - set(docs_by_id))
        remaining_ids = set(docs_by_id)
    assert dropped_by_stage == [{-5, -4, -3, 7}, {4}, {5}, {6}]
    assert (docs_by_id[1].text, docs_by_id[2].text, docs_by_id[2].n_chars) == (
        ROWS[0][1],
        prose(2, 40),
        len(prose(2, 40)),
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    } == remaining_ids


def test_empty_corpus_passes_through_all_stages(spark, folder):
    labelled_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_training_set_build_resumes_after_failure_and_reruns_on_benchmark_change(
    spark, folder, monkeypatch
):
    labelled_documents(spark, ROWS).write.parquet(f"{folder}/documents.parquet")
    warehouse = Warehouse(spark, f"{folder}/training")
    with monkeypatch.context() as patch, pytest.raises(FileNotFoundError):
        patch.setenv("TOKENIZER_DIR", f"{folder}/nowhere")
        corpus_pipeline.build_training_set(spark, folder, warehouse.root)
    assert warehouse.snapshot().version == 4

    counts = corpus_pipeline.build_training_set(spark, folder, warehouse.root)
    assert (list(counts.values())[:-1], warehouse.snapshot().version) == (
        [6, 5, 4, 3],
        5,
    )
    sequences = warehouse.read("sequences").collect()
    sequence_spans = (
        (row, zip(row.doc_ids, row.offsets, [*row.offsets[1:], None]))
        for row in sequences
    )
    chunks = [
        (doc_id, row.ids[start:stop])
        for row, spans in sequence_spans
        for doc_id, start, stop in spans
    ]
    tokenized_docs = enumerate(
        token_ids(PACKING_VOCABULARY, [ROWS[0][1], prose(2, 40), ESSAY]), start=1
    )
    assert sorted(chunks) == sorted(
        (doc_id, ids[start : start + 2048])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 2048)
    )
    assert counts["sequences"] == len(sequences)

    create_df(spark, "item_id long, text string", []).write.parquet(
        f"{folder}/benchmark.parquet", mode="overwrite"
    )
    counts = corpus_pipeline.build_training_set(spark, folder, warehouse.root)
    assert (counts["benchmark_decontamination"], warehouse.snapshot().version) == (4, 7)
