"""Mix the sources of a corpus according to target weights, producing shuffled output shards.

Each source's documents are hashed into blocks of roughly equal size, and each epoch iterates over a permutation of
those blocks. A source's quota is the exact number of blocks its schedule needs to reach its target. A binary tree then
splits the quotas across shards with a multivariate hypergeometric draw at every node, which distributes the blocks
just as a global shuffle would. Each shard derives its own leaf from seeds alone, draws that range of every schedule,
and shuffles its documents locally, so no global sort is needed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from gamerank.llm.frames import nest_as_document
from gamerank.plans.ordering import OrderedGroups
from gamerank.plans.scratch import MaterializedFrame, materialize

# Per-source planning runs on the driver, so the number of sources is capped.
MAX_SOURCES = 100_000
# NumPy's limit on the population size of a hypergeometric draw.
_MAX_BLOCKS = 10**9 - 1

Source = str | None


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, with nulls last."""
    return source is None, source or ""


def source_sizes(documents: DataFrame) -> dict[Source, int]:
    """Return the total `size` per `source`. Raises ValueError if there are more than `MAX_SOURCES` sources."""
    totals = (
        documents.groupBy("source")
        .agg(F.sum(greatest("size", lit(0))))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return dict(map(tuple, totals))


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    remaining = Fraction(total)
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            Fraction(max_epochs) * sizes[source],
            remaining * positive_weights[source] / remaining_weight,
        )
        targets[source], remaining, remaining_weight = (
            float(target),
            remaining - target,
            remaining_weight - positive_weights[source],
        )
    return targets


def shard_draw_ranges(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first draw index and the draw count per source for one shard (a leaf of the splitting tree)."""
    total, low, high = int(quotas.sum()), 0, shards
    starts, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // shards - total * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


@dataclass(frozen=True)
class _SourceSchedule:
    """Sampling schedule over one source's `blocks`: `epochs` full epochs, then `rest` words of a partial epoch."""

    number: int
    source: Source
    blocks: int
    epochs: int
    rest: int
    seed: int

    def permutation(self, epoch: int) -> tuple[int, int]:
        """Return the epoch's `step` and `shift`, which map a block to position `(step * block + shift) % blocks`."""
        step, shift = (
            np.random.default_rng([self.seed, self.number, epoch, 1])
            .integers(self.blocks, size=2)
            .tolist()
        )
        return (
            next(
                step
                for step in itertools.count(step)
                if math.gcd(step, self.blocks) == 1
            ),
            shift,
        )

    def draw(self, index: int) -> dict[str, int]:
        epoch, position = divmod(index, self.blocks)
        step, shift = self.permutation(epoch)
        block = (position - shift) * pow(step, -1, self.blocks) % self.blocks
        return {"walk": self.number, "block": block, "epoch": epoch}


def _first_fit(sizes: Mapping[int, int], capacity: int, selected: set[int]) -> set[int]:
    """Greedily extend `selected`, in key order, with each remaining key that still fits within `capacity`."""
    remaining = capacity - sum(map(sizes.get, selected))
    added = set()
    for key in sorted(sizes.keys() - selected):
        if sizes[key] <= remaining:
            remaining -= sizes[key]
            added.add(key)
    return selected | added


def _fill_last_block(block: pa.Table) -> pa.Table:
    """Select documents from a schedule's last block whose total size approximates the `needed` word count.

    If first-fit falls short, retry starting from the smallest excluded document and keep the closer result.
    """
    words_needed = block["needed"][0].as_py()
    sizes = dict(zip(block["key"].to_pylist(), block["size"].to_pylist()))
    candidates = [_first_fit(sizes, words_needed, set())]
    if excluded := sorted(sizes.keys() - candidates[0]):
        candidates.append(
            _first_fit(sizes, words_needed, {min(excluded, key=sizes.get)})
        )
    selected_keys = sorted(
        min(candidates, key=lambda keys: abs(sum(map(sizes.get, keys)) - words_needed))
    )
    block_row = block.select(["walk", "block", "epoch", "place"])[:1]
    return block_row.append_column(
        "only", pa.array([selected_keys], pa.list_(pa.int64()))
    )


def _plan_last_blocks(assigned_df: DataFrame) -> MaterializedFrame:
    """Find the last `block` of each schedule ending mid-epoch, its position (`place`) and the keys to keep (`only`)."""
    partial_epoch_df = assigned_df.where(col("rest") > 0)
    block_sizes = materialize(
        partial_epoch_df.groupBy("walk", "place", "rest").agg(
            F.sum("size").alias("words")
        )
    )
    cumulative_df = OrderedGroups(block_sizes, ["walk"], ["place"]).running(
        sums={"through": col("words")}
    )
    words_needed = col("rest") - col("through") + col("words")
    cutoffs_df = cumulative_df.where(words_needed.between(1, col("words"))).select(
        "walk", "place", words_needed.alias("needed")
    )
    candidates_df = (
        partial_epoch_df.join(broadcast(cutoffs_df), ["walk", "place"])
        .groupBy(
            "walk", "block", col("epochs").alias("epoch"), "place", "needed", "key"
        )
        .agg(F.sum("size").alias("size"))
    )
    schema = "walk long, block long, epoch long, place long, only array<long>"
    return materialize(
        candidates_df.groupBy("walk").applyInArrow(_fill_last_block, schema)
    )


def _draw_blocks(
    walks: Sequence[_SourceSchedule],
    quotas: np.ndarray,
    shards: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        starts, counts = shard_draw_ranges(quotas, shards, shard, seed)
        ranges = (
            (walks[n], range(starts[n], starts[n] + counts[n]))
            for n in np.flatnonzero(counts)
        )
        yield pa.RecordBatch.from_pylist(
            [
                {**schedule.draw(i), "shard": shard}
                for schedule, indices in ranges
                for i in indices
            ]
        )


def _assign_blocks(
    documents: DataFrame, walks: Sequence[_SourceSchedule], seed: int
) -> DataFrame:
    """Assign each eligible `document` a hash `key`, a `block`, and that block's last-epoch position (`place`)."""
    schedules_df = documents.sparkSession.createDataFrame(
        [
            (s.source, s.number, s.blocks, s.epochs, s.rest, *s.permutation(s.epochs))
            for s in walks
        ],
        "source string, walk long, blocks long, epochs long, rest long, step long, shift long",
    )
    return (
        nest_as_document(documents)
        .where(col("document.size") > 0)
        .join(broadcast(schedules_df), col("document.source").eqNullSafe(col("source")))
        .withColumn("size", col("document.size").cast("long"))
        .withColumn("key", xxhash64(lit(seed), "document.doc_id", "size"))
        .withColumn("block", pmod("key", "blocks"))
        .withColumn(
            "place", (col("step") * col("block") + col("shift")) % col("blocks")
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan whose materialized `draws` assign the sampled blocks of each epoch to shards."""

    walks: Sequence[_SourceSchedule]
    draws: DataFrame
    seed: int

    def draw(self, documents: DataFrame) -> DataFrame:
        """Sample the mix from the rows the plan was built for, which may now have extra columns such as their text.

        Each sampled copy is a row with its `shard`, 1-based `position` in that shard, 0-based `epoch`, and the original
        row as `document`. The rows of each shard are contiguous and in order.
        """
        joined_df = _assign_blocks(documents, self.walks, self.seed).join(
            self.draws, ["walk", "block"]
        )
        sampled_df = joined_df.where(
            isnull("only") | array_contains("only", col("key"))
        )
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64("key", "epoch"), "walk"
        )
        return sampled_df.select(
            "shard",
            row_number().over(shard_window).alias("position"),
            "epoch",
            "document",
        )


def plan_mix(
    documents: DataFrame,
    targets: Mapping[Source, float],
    seed: int = 0,
    block_words: int = 1 << 15,
    shard_blocks: int = 32,
) -> MixPlan:
    """Plan a sample of roughly each source's target word count, repeating documents only after all have been used.

    `documents` needs only `doc_id`, `source` and `size` (in words), and is scanned several times. Each source deviates
    from its target by at most half a document. The mix is deterministic given the rows and `seed`.

    A null source is treated as its own source. Rows with a null or non-positive size, and sources without a target, are
    excluded. Rows with the same ID and size, including null IDs, are sampled or skipped together. An empty input
    produces an empty mix.
    """
    spark = documents.sparkSession
    sizes = source_sizes(documents)
    active_sources = sorted(
        (
            source
            for source, size in sizes.items()
            if size and targets.get(source, 0) > 0
        ),
        key=source_order,
    )
    schedules = [
        _SourceSchedule(
            n,
            source,
            math.ceil(sizes[source] / block_words),
            *divmod(round(targets[source]), sizes[source]),
            seed,
        )
        for n, source in enumerate(active_sources)
    ]
    if (
        sum(schedule.blocks * (schedule.epochs + 1) for schedule in schedules)
        > _MAX_BLOCKS
    ):
        raise ValueError("the mix has too many blocks; raise block_words")
    assigned_df = _assign_blocks(documents, schedules, seed)
    last_blocks_df = _plan_last_blocks(assigned_df).frame
    quotas = np.array(
        [schedule.epochs * schedule.blocks for schedule in schedules], np.int64
    )
    for schedule_idx, position in last_blocks_df.select("walk", "place").collect():
        quotas[schedule_idx] += position + 1

    num_shards = math.ceil(quotas.sum() / shard_blocks)
    draws_df = spark.range(num_shards).mapInArrow(
        partial(_draw_blocks, schedules, quotas, num_shards, seed),
        "walk long, block long, epoch long, shard long",
    )
    return MixPlan(
        schedules,
        materialize(
            draws_df.join(
                last_blocks_df.drop("place"), ["walk", "block", "epoch"], "left"
            )
        ).frame,
        seed,
    )
