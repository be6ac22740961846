"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing labels and benchmark
items. All stages except the last preserve the input columns, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from gamerank.llm import recipe, tables
from gamerank.llm.decontamination import drop_contaminated
from gamerank.llm.line_dedup import remove_shared_lines
from gamerank.llm.mixing import plan_mix, source_sizes
from gamerank.llm.simhash import drop_near_duplicates
from gamerank.llm.words import WHITESPACE, word_count
from gamerank.plans.files import RunFolderTracker
from gamerank.plans.scratch import new_scratch_path, scratch_scope, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text scores below the quality threshold. Null text is treated as empty."""
    classifier = recipe.train_quality_classifier(docs, tables.labels(spark, sf_dir))
    return docs.where(classifier.score(col("text")) >= recipe.MIN_QUALITY)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in earlier documents, update `n_chars`, and drop documents that become blank.

    Rows with no removed lines, such as those with a null id or text, pass through unchanged.
    """
    has_removed_lines = size("removed_lines") > 0
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    deduped = remove_shared_lines(docs).where(
        ~has_removed_lines | col("text").rlike(f"[^{WHITESPACE}]")
    )
    return deduped.withColumn(
        "document", when(has_removed_lines, updated_doc).otherwise(col("document"))
    ).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id per group. Null and blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per sampled copy of a document in the training mix, excluding texts with no words.

    Adds `size` (word count), `epoch`, `shard` and `position`, overwriting any existing columns with those names.
    """
    docs_with_size = docs.withColumn("size", word_count(col("text")))
    doc_metadata = materialize(docs_with_size.select("doc_id", "source", "size")).frame
    mixed = plan_mix(doc_metadata, recipe.mix_targets(source_sizes(doc_metadata))).draw(
        docs_with_size
    )
    updated_doc = col("document")
    for name in ("epoch", "shard", "position"):
        updated_doc = updated_doc.withField(name, col(name))
    return mixed.withColumn("document", updated_doc).select("document.*")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output stays in shared storage until the next is written."""
    docs = tables.documents(spark, sf_dir)
    output_tracker = RunFolderTracker(spark)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), path=path).frame
        output_tracker.add(path)
        output_tracker.keep_only({path})
    return docs
