"""Queries that run each corpus operator on the full tables in a data directory, with production parameters."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    array_sort,
    assert_true,
    broadcast,
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    sha2,
    split,
    substring_index,
    when,
)

from gamerank.llm import recipe, tables, warc
from gamerank.llm.decontamination import find_leaks
from gamerank.llm.frames import select_id_and_text
from gamerank.llm.licenses import scan_licenses
from gamerank.llm.line_dedup import remove_shared_lines
from gamerank.llm.mixing import plan_mix, source_sizes
from gamerank.llm.search import build_index, search
from gamerank.llm.simhash import near_duplicate_groups
from gamerank.llm.substring_dedup import remove_repeated_passages
from gamerank.llm.words import normalize_whitespace, word_count
from gamerank.plans.scratch import new_scratch_path, materialize

# License notices whose occurrences are counted in the license report.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the full corpus for each document whose ID is divisible by 50."""
    documents = select_id_and_text(tables.documents(spark, data_dir))
    queries_df = documents.where(col("doc_id") % 50 == 0).toDF("query_id", "text")
    return search(build_index(documents), queries_df, k=10)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the rest."""
    deduplicated_df = remove_repeated_passages(
        tables.documents(spark, data_dir), window=50
    )
    kept_sha256 = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", kept_sha256)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, deduplicating payloads, and return the records read back.

    Newly written archives must be valid, so any unreadable section raises an error.
    """
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(
        tables.read_pages(spark, data_dir),
        archive_dir,
        datetime.datetime.now(datetime.timezone.utc),
    )
    headers = col("headers")
    content_length = regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    payload_bytes = when(col("record_type") == "revisit", content_length).otherwise(
        length("payload")
    )
    is_valid = isnull(
        assert_true(isnull("problem"), concat_ws(" ", "archive", "offset", "problem"))
    )
    return (
        warc.read_archives(spark, archive_dir)
        .where(is_valid)
        .select(
            headers[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            payload_bytes.alias("payload_bytes"),
            substring_index(headers["warc-payload-digest"], ":", -1).alias(
                "payload_digest"
            ),
            "record_type",
            headers[warc.REFERS_TO_PAGE_ID_FIELD.lower()]
            .cast("long")
            .alias("refers_to"),
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `BASE_NOTICES` count and positions, all detected licenses, and the best match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template"].isin(*BASE_NOTICES)
    )
    return scan_licenses(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, the benchmark items it contains, and its maximum overlap scores."""
    metric_names = ("score", "question_overlap", "answer_overlap")
    return find_leaks(
        select_id_and_text(tables.documents(spark, data_dir)),
        tables.read_benchmark(spark, data_dir),
    ).select(
        "document.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        col("leaks.item_id").alias("item_ids"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in metric_names
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the first document in its near-duplicate group.

    Groups are the connected components of fingerprints within a Hamming distance of 4.
    """
    groups_df = near_duplicate_groups(
        tables.documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the word count it adds to the training mix."""
    size = word_count(col("text")).alias("size")
    row_id = monotonically_increasing_id().alias("row")
    doc_sizes_df = materialize(
        tables.documents(spark, data_dir).select("doc_id", "source", size, row_id)
    ).frame
    sizes = source_sizes(doc_sizes_df)
    targets = recipe.mix_targets(sizes)
    sampled_words_df = (
        plan_mix(doc_sizes_df, targets)
        .draw(doc_sizes_df)
        .groupBy("document.row")
        .agg(F.sum("document.size").alias("taken"))
    )
    targets_df = spark.createDataFrame(
        [(source, sizes[source], targets[source]) for source in sizes],
        "name string, source_size long, target double",
    )
    return (
        doc_sizes_df.join(broadcast(targets_df), col("source").eqNullSafe(col("name")))
        .join(sampled_words_df, "row", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of lines removed as duplicates of earlier documents, and final text."""
    return remove_shared_lines(
        select_id_and_text(tables.documents(spark, data_dir))
    ).select(
        "document.doc_id",
        coalesce(array_size(split("document.text", "\n")), lit(0))
        .cast("long")
        .alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality, and whether its label was held out."""
    documents = select_id_and_text(tables.documents(spark, data_dir))
    score = recipe.train_quality_classifier(
        documents, tables.labels(spark, data_dir)
    ).score(col("text"))
    scored_df = documents.select(
        "doc_id",
        recipe.is_held_out(col("doc_id")).alias("held_out"),
        score.alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= recipe.MIN_QUALITY).cast("int")
    )
