"""Test that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import os

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.llm import jobs, packing
from forecourt.llm.tables import write_to_staging
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, text
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    pd.DataFrame(
        {"doc_id": range(100), "toxic": [int(n < 20) for n in range(100)]}
    ).to_parquet(path / "labels.parquet")
    pd.DataFrame({"item_id": [1, 2], "text": [text(-1000, 30), None]}).to_parquet(
        path / "benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_its_target_content(spark, documents, folder):
    # The toxic text and the email address are synthetic.
    rows = [(n, text(n, 90) + " idiot scum" * (n < 20 or n == 150)) for n in range(200)]
    rows += [
        (300, rows[50][1]),
        (301, f"{text(301, 50)} {text(-1000, 30)}"),
        (302, f"{text(302, 50)} jo@example.org"),
    ]
    docs = documents(*rows, *EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [{*range(20), 150}, {300, 9002, 9003}, {301}, set()], strict=True
    ):
        filtered_df = write_to_staging(stage(spark, docs, folder), name)
        assert filtered_df.dtypes == docs.dtypes
        assert {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in filtered_df.collect()
        } == dropped_ids
        docs = filtered_df
    changed_rows = set(collect_sorted_tuples(docs.select("doc_id", "text"))) - {
        *rows,
        *EDGE_CASE_DOCUMENTS,
    }
    assert (
        changed_rows == {(302, f"{text(302, 50)} [EMAIL]")}
        and docs.where("n_chars != length(text)").isEmpty()
    )
    assert collect_sorted_tuples(
        pack(spark, docs, folder).where("start = 0").select("doc_id")
    ) == collect_sorted_tuples(docs.select("doc_id"))


def test_pipeline_handles_empty_corpus(spark, documents, folder):
    documents().write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_assembles_sequences_from_final_stage_output_only(spark, documents, folder):
    content, (_, pack) = f"{text(1, 50)} [EMAIL]", corpus_pipeline.STAGES[-1]
    (sequence,) = packing.assemble_sequences(
        pack(spark, documents((1, content)), folder)
    ).collect()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    expected = [*tokenizer.encode(content, add_special_tokens=False).ids, jobs.END_ID]
    assert np.frombuffer(sequence.ids, "<u4")[: sequence.tokens].tolist() == expected
