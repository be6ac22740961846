"""Tests for the corpus pipeline on a synthetic corpus with one injected case per stage."""

from __future__ import annotations

from pyspark.sql.functions import lit

import corpus_pipeline
from gamerank.llm import tables
from gamerank.plans.scratch import materialize
from tests.llm.support import (
    CLASHING_COLUMNS,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    write_corpus_folder,
)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_item = generate_text("item", 30)
    near_duplicate = generate_text("near", 3000)
    clean = {
        n: f"{generate_text(n, 20 + 30 * n)}\n{generate_text(-n - 1, 20)}"
        for n in range(100)
    }
    low_quality = {
        100 + n: generate_text(("junk", n), 20 + 20 * n).replace(" ", "!! ")
        for n in range(50)
    }
    injected = {
        200: clean[1],
        201: f"{generate_text('own', 40)}\n{generate_text(-3, 20)}",
        202: near_duplicate,
        203: near_duplicate + " w1",
        204: f"{generate_text('before', 50)} {benchmark_item} {generate_text('after', 50)}",
    }
    data_dir = write_corpus_folder(
        tmp_path,
        documents=[
            (n, text, "en", f"src{n % 4}", len(text))
            for n, text in {**clean, **low_quality, **injected}.items()
        ],
        labels=[(n, int(n in clean)) for n in range(140)],
        benchmark=[(0, benchmark_item)],
    )
    documents_df, removed_ids = tables.documents(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, documents_df = (
            documents_df,
            materialize(stage(spark, documents_df, data_dir)).frame,
        )
        assert documents_df.dtypes == input_df.dtypes
        removed_ids.append(
            {row.doc_id for row in input_df.collect()}
            - {row.doc_id for row in documents_df.collect()}
        )
    assert removed_ids == [set(low_quality), {200}, {203}, {204}]
    retained_by_id = {row.doc_id: row for row in documents_df.collect()}
    assert (retained_by_id[201].text, retained_by_id[201].n_chars) == (
        generate_text("own", 40),
        len(generate_text("own", 40)),
    )

    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert all(
        row[:5] == tuple(retained_by_id[row.doc_id]) and row.epoch < 2
        for row in mixed_rows
    )
    assert (
        abs(
            sum(row.size for row in mixed_rows)
            / sum(len(row.text.split()) for row in retained_by_id.values())
            - 1.5
        )
        < 0.01
    )


def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(spark, tmp_path):
    data_dir = write_corpus_folder(
        tmp_path, labels=[(n, 1) for n in range(9000, 9006)], benchmark=[(None, None)]
    )
    documents_df = materialize(
        make_corpus(spark, make_edge_case_rows()).withColumn(
            "source", lit(None).cast("string")
        )
    ).frame
    results = [
        stage(spark, documents_df, data_dir).collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [len(rows) for rows in results[:-1]] == [12, 12, 5, 12]
    assert {row.doc_id for row in results[-1]} == {
        doc_id for doc_id, text in make_edge_case_rows() if text and text.strip()
    }
    assert all(
        row[name] == name
        for rows in results[:-1]
        for row in rows
        for name in CLASHING_COLUMNS
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_folder(tmp_path)).isEmpty()
