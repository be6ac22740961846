"""PGN movetext analytics: moves, opening classification, result validation and clock statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    max_by,
    md5,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
)

from gamerank.functions import pgn, tags
from gamerank.functions.evaluation import evaluate_once
from gamerank.plans.scratch import frees_scratch, materialize
from gamerank.plans.skew import lookup_join
from gamerank.sources.lines import LineTable

# A player is in time trouble when less than this percentage of the starting clock remains.
_TIME_TROUBLE_PERCENT = 10
_OPENING_PLIES = 12


def explode_plies(table: LineTable) -> DataFrame:
    """Return one row per `ply` of every game, with its `move`, `annotation` and `clock_seconds`."""
    plies = table.movetexts({}).select(
        "line_id", posexplode(pgn.split_plies("movetext")).alias("place", "piece")
    )
    return plies.select(
        "line_id", (col("place") + 1).alias("ply"), *pgn.move_columns(col("piece"))
    )


def _move_prefix_hash(depth: Column | int) -> Column:
    """Return a 128-bit hash of a game's first `depth` plies."""
    return unhex(md5(array_join(F.slice("moves", 1, depth), " "))).alias("line_of_play")


@frees_scratch
def classify_openings(games: DataFrame) -> DataFrame:
    """Infer missing or invalid `eco` codes from the longest `movetext` prefix shared with a game that has a valid code.

    `depth` is the prefix length in plies. `eco` is the most frequent code among the matching games, with ties broken
    by the smallest code, or null at depth 0. The maximum depth doubles on each iteration, and only games whose prefix
    is still shared by both labeled and unlabeled games are carried forward.
    """
    eco, depth = col("eco"), col("depth")
    valid_eco = when(eco.rlike(r"\A[A-E][0-9]{2}\z"), eco).alias("eco")
    metrics = {"uncoded": count_if(eco.isNull())}
    moves = transform(pgn.split_plies("movetext"), pgn.bare_move).alias("moves")
    remaining = materialize(games.select("line_id", valid_eco, moves), metrics)
    results = remaining.frame.where(eco.isNull()).select(
        "line_id", lit(0).alias("depth"), "eco"
    )
    min_depth, max_depth = 1, _OPENING_PLIES
    while remaining.metrics["uncoded"]:
        depths = explode(sequence(lit(min_depth), least(size("moves"), lit(max_depth))))
        prefixes = remaining.frame.where(size("moves") >= min_depth).withColumn(
            "depth", depths
        )
        eco_counts = (
            prefixes.dropna(subset="eco")
            .groupBy(_move_prefix_hash(depth), "eco")
            .count()
        )
        eco_by_prefix = eco_counts.groupBy("line_of_play").agg(
            min_by("eco", struct(-col("count"), "eco")).alias("eco")
        )
        unlabeled = prefixes.where(eco.isNull()).select(
            "line_id", "depth", _move_prefix_hash(depth)
        )
        matched = materialize(
            lookup_join(unlabeled, eco_by_prefix, ["line_of_play"], "inner")
        ).frame
        results = results.unionByName(matched.drop("line_of_play"))

        shared_prefixes = (
            matched.where(depth == max_depth).select("line_of_play").distinct()
        )
        longer_games = remaining.where(size("moves") > max_depth).select(
            "*", _move_prefix_hash(max_depth)
        )
        remaining = materialize(
            lookup_join(longer_games, shared_prefixes, ["line_of_play"], "inner").drop(
                "line_of_play"
            ),
            metrics,
        )
        min_depth = max_depth + 1
        max_depth = 2 * max_depth
    return results.groupBy("line_id").agg(
        F.max("depth").alias("depth"), max_by("eco", "depth").alias("eco")
    )


def find_result_mismatches(table: LineTable) -> DataFrame:
    """Return games whose movetext result differs from their Result tag. Ranking uses only the tag."""
    games = table.movetexts({"Result": "result"})
    results = games.select(
        "line_id",
        "file_name",
        "result",
        evaluate_once(moves_result=pgn.extract_movetext_result("movetext")),
    )
    return results.where(col("result") != col("moves_result"))


def clock_stats_by_move(table: LineTable) -> DataFrame:
    """Compute the clock reading count, mean time left and time-trouble share per time control and move number."""
    readings = table.movetexts({"TimeControl": "time_control"}).select(
        "time_control", inline(pgn.extract_clock_readings("movetext"))
    )
    # Pre-aggregate identical readings so the time control is parsed once per group rather than once per move.
    counts = (
        readings.groupBy("time_control", "move_no", "seconds_left")
        .count()
        .where(tags.base_seconds().isNotNull())
    )
    count = col("count")
    seconds_left = col("seconds_left")
    in_time_trouble = 100 * seconds_left < _TIME_TROUBLE_PERCENT * tags.base_seconds()
    return counts.groupBy("time_control", "move_no").agg(
        F.sum(count).alias("readings"),
        (F.sum(count * seconds_left) / F.sum(count)).alias("mean_seconds_left"),
        (F.sum(when(in_time_trouble, count).otherwise(0)) / F.sum(count)).alias(
            "short_share"
        ),
    )
