"""Tests for the corpus queries on the sample data."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from gamerank.llm import queries, statements
from tests.llm.support import (
    TABLE_SCHEMAS,
    make_edge_case_rows,
    terms_of,
    words_of,
    write_corpus_folder,
)
from tests.support import assert_rows_equal, read_table


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
        (queries.substring_dedup, statements.SUBSTRING_DEDUP_SQL),
        (queries.warc_round_trip, statements.WARC_ROUND_TRIP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_duckdb_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement)
        result_df = query(spark, medium_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall(), 1e-7)


def test_license_scan_counts_base_notices_and_adds_labels(spark, medium_dir):
    labels = dict(zip(queries.BASE_NOTICES, ("mit", "apache-2", "cc-by-nc")))

    def build_expected_row(document):
        words = terms_of(document["text"])
        ngrams = (
            (start, " ".join(words[start : start + length]))
            for start in range(len(words))
            for length in (3, 4)
        )
        label_by_offset = {
            start: labels[ngram] for start, ngram in ngrams if ngram in labels
        }
        matched_labels = ",".join(sorted(set(label_by_offset.values())))
        return (
            document["doc_id"],
            len(words),
            len(label_by_offset),
            min(label_by_offset, default=None),
            max(label_by_offset, default=None),
            matched_labels,
        )

    rows = queries.license_scan(spark, medium_dir).collect()
    assert_rows_equal(
        [row[:6] for row in rows],
        map(build_expected_row, read_table(medium_dir, "documents")),
    )
    assert {"mit", "apache-2", "cc-by-nc", "gpl-3"} <= {row.labels for row in rows}
    assert all(
        row.base_labels in row.labels and row.score == bool(row.labels) for row in rows
    )


def test_benchmark_leaks_flags_exactly_the_documents_containing_an_item(
    spark, medium_dir
):
    items = read_table(medium_dir, "benchmark")
    expected = [
        (
            document["doc_id"],
            [item["item_id"] for item in items if item["text"] in document["text"]],
        )
        for document in read_table(medium_dir, "documents")
    ]
    assert_rows_equal(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "item_ids"),
        expected,
    )
    assert sum(bool(item_ids) for _, item_ids in expected) > 10


def test_exact_duplicates_are_grouped_with_original_and_emptied_by_line_dedup(
    spark, medium_dir
):
    first_id_by_text = {}
    documents = sorted(
        read_table(medium_dir, "documents"), key=lambda document: document["doc_id"]
    )
    original_ids = {
        row["doc_id"]: first_id_by_text.setdefault(row["text"], row["doc_id"])
        for row in documents
    }
    duplicates = {
        doc_id: original_id
        for doc_id, original_id in original_ids.items()
        if doc_id != original_id
    }
    groups = {
        row.doc_id: row for row in queries.simhash_groups(spark, medium_dir).collect()
    }
    deduplicated = {
        row.doc_id: row for row in queries.line_dedup(spark, medium_dir).collect()
    }
    assert duplicates and groups.keys() == deduplicated.keys() == original_ids.keys()
    assert {len(row.fingerprint) for row in groups.values()} == {16}
    for doc_id, original_id in duplicates.items():
        assert groups[doc_id][1:] == groups[original_id][1:]
        assert (
            deduplicated[doc_id].text == ""
            and deduplicated[doc_id].n_removed == deduplicated[doc_id].n_lines
        )


def test_source_mix_samples_one_and_a_half_epochs_and_each_document_at_most_twice(
    spark, medium_dir
):
    rows = queries.source_mix(spark, medium_dir).collect()
    sizes = {
        document["doc_id"]: len(words_of(document["text"]))
        for document in read_table(medium_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    targets = {row.source: row.target for row in rows}
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sampled_words == pytest.approx(targets, rel=0.01)


def test_predicts_held_out_quality_without_label_leakage(spark, medium_dir, tmp_path):
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    labels = {
        label["doc_id"]: label["quality"] for label in read_table(medium_dir, "labels")
    }
    for quality in (0, 1):
        held_out = [
            rows[doc_id]
            for doc_id in labels
            if rows[doc_id].held_out and labels[doc_id] == quality
        ]
        assert (
            sum(row.predicted == quality for row in held_out)
            >= 0.95 * len(held_out)
            > 5
        )

    flipped_labels = [
        (doc_id, quality ^ rows[doc_id].held_out) for doc_id, quality in labels.items()
    ]
    texts = [
        (document["doc_id"], document["text"])
        for document in read_table(medium_dir, "documents")
    ]
    rescored_df = queries.quality_scores(
        spark, write_corpus_folder(tmp_path, documents=texts, labels=flipped_labels)
    )
    assert_rows_equal(rescored_df, rows.values(), 1e-6)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_queries_return_one_row_per_input_row(spark, tmp_path, rows):
    data_dir = write_corpus_folder(
        tmp_path,
        documents=rows,
        pages=[(page_id, None, html) for page_id, html in rows],
    )
    for query in (
        queries.substring_dedup,
        queries.warc_round_trip,
        queries.license_scan,
        queries.benchmark_leaks,
        queries.simhash_groups,
        queries.source_mix,
        queries.line_dedup,
        queries.quality_scores,
    ):
        assert Counter(row[0] for row in query(spark, data_dir).collect()) == Counter(
            row[0] for row in rows
        )
