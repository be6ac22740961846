"""SimHash near-duplicate detection, using exact neighbour search over a sharded forest of vantage-point trees."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

from gamerank.graph.components import component_labels
from gamerank.llm import runs
from gamerank.llm.frames import select_id_and_text, nest_as_document, row_key, text_hash
from gamerank.llm.vantage_points import (
    NodePoints,
    ShardRouter,
    build_subspaces,
    find_spanning_edges,
)
from gamerank.llm.words import TokenizedTexts, map_texts
from gamerank.plans.ordering import top_n_per_group
from gamerank.plans.scratch import MaterializedFrame, materialize
from gamerank.plans.skew import lookup_join

_SEED = 42
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)

_SAMPLES_PER_SHARD = 32
# Cap on sampled fingerprints. Once it is reached, the routers stop growing and the shards get larger.
_MAX_SAMPLE = 1 << 19
_BATCHES_PER_ROUTING = 32


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    tokenized = TokenizedTexts.split(pc.ascii_lower(texts))
    shingle_counts = np.maximum(
        tokenized.sizes - shingle_words + 1, tokenized.sizes > 0
    )
    lengths = np.repeat(np.minimum(tokenized.sizes, shingle_words), shingle_counts)
    shingles = tokenized.phrases(
        runs.concat_ranges(tokenized.starts, shingle_counts), lengths
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)),
        "<u8",
        len(lengths),
    )
    # Deriving bit counts from per-text byte histograms takes 8 passes instead of 64.
    bin_offsets = runs.run_indices(shingle_counts) * 256
    histograms = (
        np.bincount(
            bin_offsets + hashes.view(np.uint8)[byte::8], minlength=256 * len(texts)
        )
        for byte in range(8)
    )
    bit_counts = np.hstack(
        [
            histogram.reshape(-1, 256).astype(np.float64) @ _BYTE_BITS
            for histogram in histograms
        ]
    )
    return pa.array(
        np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        ).view("<i8")[:, 0]
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Shingles are word n-grams, with A-Z lowercased and duplicates included. A text with fewer than `shingle_words`
    words is a single shingle, and a null or blank text has fingerprint 0.
    """
    return map_texts(
        text, lambda: partial(_compute_fingerprints, shingle_words), pa.int64()
    )


def _route_fingerprints(
    routers: Sequence[ShardRouter], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunks := [
        batch[0].to_numpy() for batch in itertools.islice(batches, _BATCHES_PER_ROUTING)
    ]:
        for tree, router in enumerate(routers):
            rows = [
                {
                    "tree": tree,
                    "shard": shard,
                    "members": points.members.tobytes(),
                    "visitors": points.visitors.tobytes(),
                }
                for shard, points in router.route(
                    np.concatenate(chunks).view(np.uint64)
                )
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def link_fingerprints(
    distinct_fingerprints: MaterializedFrame,
    max_distance: int = 4,
    n_trees: int | None = None,
    shard_size: int = 1 << 14,
) -> DataFrame:
    """Return `src`, `dst` edges that span the connected components of the `fingerprint` similarity graph.

    Two fingerprints are adjacent in that graph if their Hamming distance is at most `max_distance`. The top levels
    of each tree are fitted on a small sample, targeting shards of `shard_size`; the sample affects load balance but
    never the result. By default, `n_trees` is large enough for each tree to search with a radius of one bit.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    subspaces = build_subspaces(max_distance, n_trees or max_distance // 2 + 1)
    fingerprints = distinct_fingerprints.frame.select("fingerprint")
    fraction = min(
        1.0,
        _SAMPLES_PER_SHARD / shard_size,
        _MAX_SAMPLE / max(distinct_fingerprints.rows, 1),
    )
    sample = (
        fingerprints.sample(fraction, seed=_SEED)
        .toArrow()[0]
        .to_numpy()
        .view(np.uint64)
    )
    routers = [
        ShardRouter.fit(sample, _SAMPLES_PER_SHARD, subspace, max_distance)
        for subspace in subspaces
    ]

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = NodePoints(
            *(
                runs.from_binary(shard[name], np.uint64)[0]
                for name in ("members", "visitors")
            )
        )
        endpoints = find_spanning_edges(
            points, subspaces[shard["tree"][0].as_py()], max_distance
        )
        return pa.table(
            [column.view(np.int64) for column in endpoints], names=["src", "dst"]
        )

    routed = fingerprints.mapInArrow(
        partial(_route_fingerprints, routers),
        "tree long, shard long, members binary, visitors binary",
    )
    return routed.groupBy("tree", "shard").applyInArrow(
        find_shard_edges, "src long, dst long"
    )


def _label_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> MaterializedFrame:
    """Return each row's `doc_id`, text hash (`version`), `fingerprint` and connected component `label`."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    hashed = materialize(
        select_id_and_text(documents).select(
            "doc_id", text_hash("text").alias("version"), fingerprint
        )
    )
    edges = link_fingerprints(
        materialize(hashed.frame.select("fingerprint").distinct()), max_distance
    )
    labels = component_labels(edges).select(col("id").alias("fingerprint"), "label")
    return materialize(
        lookup_join(hashed, labels, ["fingerprint"]).withColumn(
            "label", coalesce("label", "fingerprint")
        )
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most `max_distance` bits. They are deduplicated before the search,
    so exact copies cost one fingerprint, and null or blank texts form one group. Rows with duplicate ids are each
    grouped by their own text. Rows with a null id are linked like any other; a group of only such rows has a null
    `component_id`. Other columns are ignored.
    """
    labelled = _label_components(documents, shingle_words, max_distance)
    component_ids = labelled.frame.groupBy("label").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(labelled, component_ids, ["label"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each group in `near_duplicate_groups`.

    All columns are preserved. Null ids sort last, and ties between equal ids are broken by a hash of the columns.
    """
    labelled = _label_components(documents, shingle_words, max_distance).frame
    canonical = F.min(struct(isnull("doc_id"), "doc_id", "version"))
    canonical_keys = (
        labelled.groupBy("label")
        .agg(row_key(canonical["doc_id"], canonical["version"]))
        .select("key")
    )
    keyed = nest_as_document(documents).select(
        "document", row_key(col("document.doc_id"), text_hash("document.text"))
    )
    deduplicated = top_n_per_group(
        keyed, ["key"], [xxhash64(col("document").cast("string"))], 1
    ).join(canonical_keys, "key", "left_semi")
    return deduplicated.select("document.*")
