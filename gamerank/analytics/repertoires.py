"""Find pairs of accounts with similar opening repertoires as white.

Candidate pairs are generated with MinHash LSH (Broder, 1997; Indyk and Motwani, 1998) and then verified exactly.
Identical repertoires are deduplicated before comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from gamerank.plans.scratch import MaterializedFrame, frees_scratch, materialize
from gamerank.plans.skew import (
    RoleLookup,
    lookup_join,
    get_shuffle_partitions,
    with_group_aggregates,
)

# Probability of missing a pair exactly at the threshold; it is much lower for more similar pairs.
_LSH_FALSE_NEGATIVE_RATE = 0.005
# Large groups are salted into blocks of about this many rows so that each block can be joined in a separate task.
_BLOCK_SIZE = 256


def _min_hashes(tokens_column: str, num_hashes: int, hashes_per_key: int) -> Column:
    """Compute `num_hashes` MinHashes of a non-empty array of hashes, combining every `hashes_per_key` into one key."""

    def compute_keys(token_lists: pa.Array) -> pa.Array:
        values = token_lists.flatten().to_numpy()
        offsets = token_lists.offsets.to_numpy()
        keys = np.zeros((num_hashes // hashes_per_key, len(token_lists)), np.int64)
        for hash_index, multiplier in enumerate(
            np.random.default_rng(0).integers(2**63, size=num_hashes) | 1
        ):
            keys[hash_index // hashes_per_key] ^= np.minimum.reduceat(
                values * multiplier, offsets[:-1] - offsets[0]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(token_lists) + 1) * len(keys), keys.T.ravel()
        )

    # Mark the UDF non-deterministic so Catalyst does not re-evaluate it in the filter it infers from an explode.
    return arrow_udf(compute_keys, "array<long>").asNondeterministic()(tokens_column)


def _lsh_band_keys(chunks: DataFrame, threshold: float, band_rows: int) -> DataFrame:
    """Return one row per repertoire and LSH band, with the repertoire's summary struct `a` and the band `key`.

    Similar repertoires share at least one key with high probability.
    """
    num_bands = (
        1
        if threshold == 1
        else math.ceil(
            math.log(_LSH_FALSE_NEGATIVE_RATE) / math.log(1 - threshold**band_rows)
        )
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(chunks.sparkSession), "id", "piece"
    )
    summary = struct("id", "size", "bitmap").alias("a")
    is_single_chunk = col("pieces") == 1
    single_chunk_keys = repartitioned.where(is_single_chunk).select(
        summary, explode(_min_hashes("tokens", num_bands * band_rows, band_rows))
    )
    multi_chunk_keys = (
        repartitioned.where(~is_single_chunk)
        .select(
            summary,
            posexplode(_min_hashes("tokens", num_bands * band_rows, 1)).alias(
                "slot", "least"
            ),
        )
        .groupBy("a", "slot")
        .agg(F.min("least").alias("least"))
        .groupBy("a", floor(col("slot") / band_rows))
        .agg(bit_xor("least").alias("key"))
    )
    return multi_chunk_keys.select("a", "key").union(single_chunk_keys)


def _explode_block_ids(max_id: Column) -> Column:
    return explode(sequence(lit(0), max_id))


def _passes_similarity_prefilter(a: Column, b: Column, threshold: float) -> Column:
    """Check whether an upper bound on two repertoires' Jaccard similarity reaches `threshold`. No false negatives.

    Their size difference and the Hamming distance of their bitmaps are both lower bounds on the symmetric difference.
    """
    min_difference = greatest(
        F.abs(a["size"] - b["size"]), bit_count(a["bitmap"].bitwiseXOR(b["bitmap"]))
    )
    total_size = a["size"] + b["size"]
    return (total_size - min_difference) / (total_size + min_difference) >= threshold


def _candidates(
    chunks: MaterializedFrame, threshold: float, band_rows: int
) -> DataFrame:
    """Return repertoire id pairs, with `a` < `b`, that share a band key and pass `_passes_similarity_prefilter`.

    Popular openings create hot keys. The prefilter is part of the join, so few false positives are emitted.
    """
    band_keys = materialize(_lsh_band_keys(chunks.frame, threshold, band_rows))
    bucket_members = materialize(
        with_group_aggregates(band_keys, ["key"], {"holders": count("*")})
        .where(col("holders") > 1)
        .select(
            "key", "a", pmod("a.id", ceil(col("holders") / _BLOCK_SIZE)).alias("block")
        )
    ).frame
    replicated_members = bucket_members.select(
        "key", col("a").alias("b"), _explode_block_ids(col("block")).alias("block")
    )
    return (
        replicated_members.join(bucket_members.hint("merge"), ["key", "block"])
        .where(
            (col("a.id") != col("b.id"))
            & _passes_similarity_prefilter(col("a"), col("b"), threshold)
        )
        .select(least("a.id", "b.id").alias("a"), greatest("a.id", "b.id").alias("b"))
        .distinct()
    )


def _find_similar_pairs(
    repertoires: MaterializedFrame,
    chunks: MaterializedFrame,
    threshold: float,
    band_rows: int,
) -> DataFrame:
    """Return the candidate pairs that meet `threshold`, plus a self-pair for each repertoire with multiple owners."""
    self_pairs = repertoires.frame.where(col("owners") > 1).select(
        col("id").alias("a"), col("id").alias("b")
    )
    candidates = materialize(
        _candidates(chunks, threshold, band_rows).unionByName(self_pairs)
    )
    pairs_with_sizes = RoleLookup(candidates, ["a", "b"]).attach(
        repertoires.select("id", "size", "pieces", "blocks"), "id"
    )
    # Chunk counts are powers of two, so each chunk of the larger repertoire maps to exactly one chunk of the other.
    chunk_index = col("piece")
    chunk_pairs = pairs_with_sizes.withColumn(
        "piece", _explode_block_ids(greatest("a_pieces", "b_pieces") - 1)
    ).withColumns(
        {
            f"{role}_piece": array(role, chunk_index % col(f"{role}_pieces"))
            for role in "ab"
        }
    )
    chunk_tokens = chunks.select(array("id", chunk_index).alias("piece"), "tokens")
    intersection_size = col("shared_openings")
    return (
        RoleLookup(materialize(chunk_pairs), ["a_piece", "b_piece"])
        .attach(chunk_tokens, "piece", "inner")
        .groupBy("a", "b", "a_size", "b_size", "a_blocks", "b_blocks")
        .agg(
            F.sum(size(array_intersect("a_piece_tokens", "b_piece_tokens"))).alias(
                "shared_openings"
            )
        )
        .withColumn(
            "similarity",
            intersection_size / (col("a_size") + col("b_size") - intersection_size),
        )
        .where(col("similarity") >= threshold)
    )


@frees_scratch
def similar_repertoires(
    games: DataFrame,
    threshold: float = 0.5,
    min_openings: int = 8,
    band_rows: int = 4,
    piece_size: int = 4096,
) -> DataFrame:
    """Find pairs of players whose sets of openings have a Jaccard `similarity` of at least `threshold`.

    LSH may miss a few pairs, but there are no false positives and the reported values are exact. Opening names are
    unvalidated text, so repertoires are split into chunks of up to roughly `piece_size` openings; chunking does not
    affect the result. Increasing `band_rows` gives fewer false-positive candidates but more keys per repertoire.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    valid_games = games.dropna(subset=["white", "opening"])
    player_openings = materialize(
        valid_games.select(
            col("white").alias("name"), xxhash64("opening").alias("token")
        ).distinct()
    )
    token_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("token", lit(64)).cast("int")
    )
    players = materialize(
        player_openings.frame.groupBy("name")
        .agg(
            bit_xor("token").alias("id"),
            count("*").alias("size"),
            bit_or(token_bit).alias("bitmap"),
        )
        .where(col("size") >= min_openings)
    )
    repertoires = materialize(
        players.frame.groupBy("id", "size", "bitmap")
        .agg(count("*").alias("owners"), F.min("name").alias("name"))
        .withColumn("blocks", ceil(col("owners") / _BLOCK_SIZE))
        .withColumn(
            "pieces",
            F.pow(lit(2), ceil(log2(ceil(col("size") / piece_size)))).cast("long"),
        )
    )
    chunks = materialize(
        lookup_join(player_openings, repertoires, ["name"], "inner")
        .groupBy(
            "id", "size", "bitmap", "pieces", pmod("token", "pieces").alias("piece")
        )
        .agg(collect_list("token").alias("tokens"))
    )
    owners = lookup_join(
        players.select("id", "name"),
        repertoires.select("id", "blocks"),
        ["id"],
        "inner",
    )
    owners = owners.select("id", pmod(xxhash64("name"), col("blocks")), "name")

    pairs = _find_similar_pairs(repertoires, chunks, threshold, band_rows)
    for role in ("a", "b"):
        pairs = pairs.withColumn("block", _explode_block_ids(col(f"{role}_blocks") - 1))
        pairs = pairs.join(
            owners.toDF(role, "block", f"{role}_name").hint("merge"), [role, "block"]
        )
    return pairs.where((col("a") != col("b")) | (col("a_name") < col("b_name"))).select(
        least("a_name", "b_name").alias("player_a"),
        greatest("a_name", "b_name").alias("player_b"),
        "shared_openings",
        "similarity",
    )
