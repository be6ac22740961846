"""Recommend openings (ECO codes) using collaborative filtering.

Uses EASE, a linear item-item model with a closed-form solution (Steck, "Embarrassingly shallow autoencoders for
sparse data", 2019). There are only 500 codes, so the model is a 500 x 500 matrix regardless of player count.
Fitting and scoring each take one distributed pass.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, position, size, substring

from gamerank.functions import tags
from gamerank.operators.games import filter_dated_games
from gamerank.plans.scratch import materialize
from gamerank.schema import OPENING_GROUPS

_ECO_CODES = [
    f"{group}{number:02d}" for group in OPENING_GROUPS for number in range(100)
]
_NUM_ECO_CODES = len(_ECO_CODES)


def _compute_co_occurrence(repertoires: DataFrame) -> np.ndarray:
    """Return a matrix with the number of players who play each pair of ECO codes."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_ECO_CODES * _NUM_ECO_CODES)
        for batch in batches:
            interactions = np.zeros((len(batch), _NUM_ECO_CODES), np.float32)
            interactions[
                batch["codes"].value_parent_indices(), batch["codes"].flatten()
            ] = 1
            counts += (interactions.T @ interactions).ravel()
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "players": counts[nonzero_indices]}
        )

    partial_counts = repertoires.select("codes").mapInArrow(
        count_pairs, "cell long, players double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("players").alias("players")).toArrow()
    )
    matrix = np.zeros(_NUM_ECO_CODES * _NUM_ECO_CODES)
    matrix[total_counts["cell"].to_numpy()] = total_counts["players"].to_numpy()
    return matrix.reshape(_NUM_ECO_CODES, _NUM_ECO_CODES)


def recommend_openings(
    games: DataFrame, cutoff: datetime.date, top_n: int = 5, min_codes: int = 3
) -> DataFrame:
    """Recommend the top unplayed ECO codes to players with at least `min_codes` codes as white before the cutoff."""
    group_index = position(substring("eco", 1, 1), lit("".join(OPENING_GROUPS))) - 1
    repertoires = materialize(
        filter_dated_games(
            games.where(col("white").isNotNull() & tags.is_opening_code())
        )
        .where(tags.is_before(cutoff))
        .groupBy(col("white").alias("name"))
        .agg(
            collect_set(
                100 * group_index + substring("eco", 2, 2).try_cast("int")
            ).alias("codes")
        )
    ).frame

    co_occurrence = _compute_co_occurrence(repertoires)
    popularity = np.diag(co_occurrence)
    # Avoid `inv`: its threaded OpenBLAS routine can deadlock in a process that has forked, as PySpark's has.
    inverse = np.linalg.pinv(
        co_occurrence + max(popularity.mean(), 1.0) * np.eye(_NUM_ECO_CODES),
        hermitian=True,
    )
    weights = (-inverse / np.diag(inverse)).astype(np.float32)
    never_played = popularity == 0

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            interactions = np.zeros((len(batch), _NUM_ECO_CODES), np.float32)
            interactions[
                batch["codes"].value_parent_indices(), batch["codes"].flatten()
            ] = 1
            scores = np.where(
                (interactions > 0) | never_played, -np.inf, interactions @ weights
            )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
            row_indices, ranks = np.nonzero(
                np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
            )
            yield pa.record_batch(
                {
                    "name": batch["name"].take(row_indices),
                    "place": (ranks + 1).astype(np.int32),
                    "eco": pa.array(_ECO_CODES).take(top_indices[row_indices, ranks]),
                }
            )

    eligible_players = repertoires.where(size("codes") >= min_codes)
    return eligible_players.mapInArrow(
        score_batches, "name string, place int, eco string"
    )
