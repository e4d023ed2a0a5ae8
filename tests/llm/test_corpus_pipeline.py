"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates, contamination and PII."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farpoint.llm.queries import TOKENIZER_FILE
from farpoint.llm.vocabularies import vocabulary_path
from tests.faults import InjectedFailure, stop_at_write
from tests.llm.support import generate_prose

BENCHMARK_QUESTION = generate_prose(99, 40)
CLEAN_DOCS = {i: generate_prose(i, 30 + 20 * i) for i in range(20)} | {
    20: generate_prose(20, 20_000),
    21: None,
    22: "",
}
LOW_QUALITY_DOCS = {
    100 + i: generate_prose(100 + i, 80).upper().replace(" ", "!! ") for i in range(8)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[3], 201: CLEAN_DOCS[20] + " One more."}
CONTAMINATED_DOCS = {
    300: f"{generate_prose(300, 100)} {BENCHMARK_QUESTION} {generate_prose(301, 100)}"
}
PII_DOCS = {
    400: f"{generate_prose(400, 150)} Born on 1 May 1990, write to jo.doe@example.org today."
}
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
    + [
        (name, pa.int64())
        for name in (
            "n_chars",
            "row",
            "score",
            "signals",
            "pii_kinds",
            "listed",
            "token_ids",
        )
    ]
)


def write_tables(directory, docs: list[tuple]) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), "score": 7}
        for doc_id, text in docs
    ]
    labels = {
        doc_id: int(doc_id in CLEAN_DOCS)
        for doc_id in [*range(0, 20, 2), 21, *range(100, 106)]
    }
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), directory / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": list(labels.values())}),
        directory / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        directory / "benchmark.parquet",
    )
    return str(directory)


def test_resumed_pipeline_applies_each_stage_once_and_keeps_clean_documents(
    spark, tmp_path
):
    docs = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | PII_DOCS
        ).items(),
        (5, CLEAN_DOCS[5]),
        (None, generate_prose(500, 60)),
    ]
    input_dir = write_tables(tmp_path, docs)
    with stop_at_write("stages", "bpe"), pytest.raises(InjectedFailure):
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/stages")
    token_rows = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/stages").collect()

    remaining_ids = {doc_id for doc_id, _ in docs}
    removed_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        (attempt_dir,) = tmp_path.glob(f"stages/part={name}/attempt=*")
        stage_output = pq.read_table(attempt_dir, partitioning=None)
        assert stage_output.schema.equals(SCHEMA) and set(
            stage_output["score"].to_pylist()
        ) == {7}
        removed_by_stage.append(remaining_ids - set(stage_output["doc_id"].to_pylist()))
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [
        set(LOW_QUALITY_DOCS),
        {*DUPLICATE_DOCS, 22},
        set(CONTAMINATED_DOCS),
        set(),
    ]

    final_docs = {row["doc_id"]: row for row in stage_output.to_pylist()}
    assert [
        doc_id
        for doc_id, row in final_docs.items()
        if row["text"] != dict(docs)[doc_id]
    ] == [400]
    assert (
        "jo.doe@" not in final_docs[400]["text"]
        and "1 May 1990" not in final_docs[400]["text"]
    )
    assert all(row["n_chars"] == len(row["text"] or "") for row in final_docs.values())

    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    expected = {
        doc_id: tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        for doc_id, row in final_docs.items()
    }
    assert {
        row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist() for row in token_rows
    } == expected
    assert len(token_rows) == len(expected)


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).count() == 0
