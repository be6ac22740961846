"""Exact top-k BM25 search over a sharded inverted index.

Documents are indexed within their input partitions, without a shuffle. Shards store raw term frequencies and are
scored with corpus-wide statistics, so merging their top hits gives exactly the same ranking as a single index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    size,
    spark_partition_id,
)

from gamerank.llm import runs
from gamerank.llm.block_max import BlockMaxIndex, Bm25, Cursors, Postings
from gamerank.llm.frames import split_for_broadcast, select_id_and_text
from gamerank.llm.words import (
    TokenizedTexts,
    map_texts,
    lookup_vocab_indices,
    estimate_text_bytes,
)
from gamerank.plans.ordering import top_n_per_group
from gamerank.plans.scratch import (
    MaterializedFrame,
    new_scratch_path,
    scratch_scope,
    materialize,
)

_SHARD_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<string>, holders array<long>, rows binary, counts binary"
_HIT_SCHEMA = "query long, query_id long, doc_id long, score double"
# Each search round covers this many times as many partitions as the previous one.
_SEARCH_ROUND_GROWTH = 4


@dataclass(frozen=True)
class SearchIndex:
    """Materialized index `shards`, tagged with their partition id (`lot`), and corpus-wide statistics.

    `lots` is the partition count, and `holders_by_term` contains each term's document frequency.
    """

    shards: DataFrame
    lots: int
    holders_by_term: DataFrame
    documents: int
    mean_length: float


def _as_list(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _serialize_shard(documents: pa.Table) -> pa.RecordBatch:
    # Sort by length: documents of similar length have similar impact scores, which keeps block-max bounds tight.
    documents = documents.take(
        np.argsort(estimate_text_bytes(documents["text"]), kind="stable")
    )
    postings = Postings.invert(TokenizedTexts.terms(documents["text"].combine_chunks()))
    run_sizes = np.array([len(postings.rows)])
    return pa.record_batch(
        {
            "doc_ids": _as_list(documents["doc_id"].to_numpy()),
            "lengths": _as_list(postings.lengths),
            "terms": _as_list(postings.terms),
            "holders": _as_list(postings.sizes),
            "rows": runs.encode_delta_varint(
                runs.run_indices(postings.sizes) * len(documents) + postings.rows,
                run_sizes,
            ),
            "counts": runs.encode_delta_varint(np.cumsum(postings.counts), run_sizes),
        }
    )


def _deserialize_shard(shard: pa.RecordBatch) -> tuple[np.ndarray, Postings]:
    doc_ids, lengths, doc_freqs = (
        shard[name].flatten().to_numpy() for name in ("doc_ids", "lengths", "holders")
    )
    rows = runs.decode_delta_varint(shard["rows"])[0] % len(doc_ids)
    term_freqs = np.diff(runs.decode_delta_varint(shard["counts"])[0], prepend=0)
    return doc_ids, Postings(
        shard["terms"].flatten(), doc_freqs, rows, term_freqs, lengths
    )


def _build_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        documents = pa.Table.from_batches([*buffered, batch])
        *full_slices, remainder = runs.batch_slices(
            estimate_text_bytes(documents["text"]), shard_bytes
        )
        yield from (
            _serialize_shard(documents[shard_slice]) for shard_slice in full_slices
        )
        buffered = documents[remainder].to_batches()
    if buffered:
        yield _serialize_shard(pa.Table.from_batches(buffered))


def build_index(documents: DataFrame, shard_bytes: int = 12 << 20) -> SearchIndex:
    """Index the `text` of every row with a non-null `doc_id`, in shards of about `shard_bytes` of text.

    Terms are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null or empty text
    counts as a document with no terms. Rows with duplicate ids are separate documents. Other columns are ignored.
    """
    valid_docs = select_id_and_text(documents).dropna(subset="doc_id")
    shard_rows = valid_docs.mapInArrow(
        partial(_build_shards, shard_bytes), _SHARD_SCHEMA
    )
    shards = materialize(
        shard_rows.withColumn("lot", spark_partition_id()),
        {
            "lots": F.max("lot") + 1,
            "documents": F.sum(size("doc_ids")),
            "words": F.sum(
                aggregate(
                    "lengths", lit(0).cast("long"), lambda total, length: total + length
                )
            ),
        },
    )
    n_partitions, n_documents, n_words = (
        shards.metrics[name] or 0 for name in ("lots", "documents", "words")
    )
    shard_doc_freqs = shards.frame.select(inline(arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    doc_freqs = materialize(
        shard_doc_freqs.groupBy("term").agg(F.sum("holders").alias("holders"))
    ).frame
    return SearchIndex(
        shards.frame,
        n_partitions,
        doc_freqs,
        n_documents,
        n_words / n_documents if n_words else 1.0,
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    tokenized = TokenizedTexts.terms(texts)
    vocabulary, term_ids = tokenized.encode()
    cursors = Cursors.open(runs.run_indices(tokenized.sizes), term_ids)
    offsets = runs.run_offsets(np.bincount(cursors.queries, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets, vocabulary.take(cursors.lists))


def _broadcast_queries(index: SearchIndex, query_block: DataFrame) -> Broadcast:
    """Broadcast a size-bounded block of queries: their ids, dictionary-encoded terms and document frequencies."""
    query_terms = query_block.select(explode("terms").alias("term")).distinct()
    vocabulary = index.holders_by_term.join(query_terms, "term").toArrow()
    queries = query_block.toArrow()
    terms = vocabulary["term"].combine_chunks()
    term_lists = queries["terms"].combine_chunks()
    return query_block.sparkSession.sparkContext.broadcast(
        {
            "ids": queries["query_id"].to_numpy(),
            "sizes": term_lists.value_lengths().to_numpy(),
            "codes": lookup_vocab_indices(term_lists.flatten(), terms).astype(np.int32),
            "terms": terms,
            "holders": vocabulary["holders"].to_numpy(),
        }
    )


@dataclass(frozen=True)
class _ShardSearcher:
    """Finds each query's top-k hits in a shard that meet its score threshold, then raises it for the next shard."""

    queries: Broadcast
    thresholds: np.ndarray
    k: int
    scoring: Bm25
    documents: int
    mean_length: float

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thresholds = self.thresholds.copy()
        for batch in batches:
            for row in range(len(batch)):
                yield from self._best_hits(
                    *_deserialize_shard(batch.slice(row, 1)), thresholds
                )

    def _best_hits(
        self, doc_ids: np.ndarray, postings: Postings, thresholds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        queries = self.queries.value
        shard_term_ids = lookup_vocab_indices(queries["terms"], postings.terms)
        # Terms that no query uses keep their shard-local document frequencies; their impact scores are never read.
        doc_freqs = postings.sizes.copy()
        doc_freqs[shard_term_ids[shard_term_ids >= 0]] = queries["holders"][
            shard_term_ids >= 0
        ]
        index = BlockMaxIndex(
            postings,
            self.scoring.impacts(postings, doc_freqs, self.documents, self.mean_length),
        )
        cursors = Cursors.open(
            runs.run_indices(queries["sizes"]),
            np.append(shard_term_ids, -1)[queries["codes"]],
        )
        for hits in index.search(cursors, thresholds, self.k):
            ranked = hits.take(
                np.lexsort((doc_ids[hits.rows], -hits.scores, hits.queries))
            )
            ranks = (
                1
                + np.arange(len(ranked.rows))
                - np.searchsorted(ranked.queries, ranked.queries)
            )
            top_hits = ranked.take(ranks <= self.k)
            kth_hits = ranked.take(ranks == self.k)
            thresholds[kth_hits.queries] = kth_hits.scores
            columns = [
                top_hits.queries,
                queries["ids"][top_hits.queries],
                doc_ids[top_hits.rows],
                top_hits.scores,
            ]
            yield pa.record_batch(
                columns, names=["query", "query_id", "doc_id", "score"]
            )


def _search_block(
    index: SearchIndex, query_block: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    """Search the shards in rounds of increasing size, using the k-th best score so far to prune later shards."""
    spark = query_block.sparkSession
    queries = _broadcast_queries(index, query_block)
    thresholds = np.zeros(len(queries.value["ids"]))
    top_hits = MaterializedFrame.empty(spark, f"{_HIT_SCHEMA}, rank int").frame
    n_searched = 0
    round_size = spark.sparkContext.defaultParallelism
    while n_searched < index.lots:
        if n_searched:
            kth_hits = (
                top_hits.where(col("rank") == k).select("query", "score").toArrow()
            )
            thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
        searcher = _ShardSearcher(
            queries, thresholds, k, scoring, index.documents, index.mean_length
        )
        shards = index.shards.where(
            col("lot").between(n_searched, n_searched + round_size - 1)
        )
        hits = shards.mapInArrow(searcher, _HIT_SCHEMA).unionByName(
            top_hits.drop("rank")
        )
        top_hits = materialize(
            top_n_per_group(hits, ["query"], [desc("score"), "doc_id"], k, "rank")
        ).frame
        n_searched = n_searched + round_size
        round_size = round_size * _SEARCH_ROUND_GROWTH
    queries.unpersist()
    return top_hits.drop("query")


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the top `k` documents for each query's full `text`, as `query_id`, `rank`, `doc_id` and `score`.

    Ties are broken by the smaller `doc_id`. Only documents that share a term with the query are ranked, so a null or
    empty text returns no rows. Queries with a null `query_id` are dropped, and duplicate ids are ranked separately.
    Queries are split by measured size into broadcast blocks of `block_bytes`, and the index is read once per block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    terms = map_texts(
        col("text").cast("string"), lambda: _distinct_terms, pa.list_(pa.string())
    )
    valid_queries = queries.dropna(subset="query_id")
    parsed = materialize(
        valid_queries.select(
            col("query_id").cast("long").alias("query_id"), terms.alias("terms")
        )
    )
    spark = queries.sparkSession
    output_path = new_scratch_path(queries.sparkSession, "rankings")
    for query_block in split_for_broadcast(parsed, block_bytes):
        with scratch_scope(spark):
            _search_block(index, query_block, k, scoring).write.parquet(
                output_path, "append"
            )
    return spark.read.schema(
        "query_id long, rank int, doc_id long, score double"
    ).parquet(output_path)
