"""Detect patterns of play that inflate PageRank scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from gamerank.analytics.players import head_to_head_scores
from gamerank.functions import tags
from gamerank.graph.adjacency import is_self_loop, rivalries_with_self_loops
from gamerank.graph.components import strong_component_labels
from gamerank.graph.model import PlayerGraph, symmetrize_edges, build_player_graph
from gamerank.graph.pagerank import Walk, pagerank
from gamerank.operators.games import (
    filter_dated_games,
    loser_value,
    winner_value,
    with_ratings,
    with_times,
)
from gamerank.plans.scratch import MaterializedFrame, frees_scratch, materialize
from gamerank.plans.skew import RoleLookup, lookup_join

# A pair's games on a day are one-sided if one player reaches both this win count and this win percentage.
ONE_SIDED_MIN_WINS = 10
ONE_SIDED_MIN_PERCENT = 90

# The z-score range (actual wins versus those predicted by ratings) over which the `thrown` score rises from 0 to 1.
_SURPRISE_RANGE = (3.0, 5.0)
# A feeder account has at least this share of its losses against one opponent, and at most this win rate.
_FEEDER_LOSS_SHARE = 0.8
_FEEDER_WIN_RATE = 0.1
# A ring is a strongly connected component of any size, formed by edges with at least this many wins.
_MIN_RING_WINS = 3
# The `ring` score rises from 0 to 1 as those edges' share of the members' matches moves through this range.
_CLOSURE_RANGE = (0.3, 0.8)
# The number of suspect wins at which the confidence weight is 0.5.
_HALF_CONFIDENCE_WINS = 5


def _is_one_sided(
    min_wins: int = ONE_SIDED_MIN_WINS, min_percent: int = ONE_SIDED_MIN_PERCENT
) -> Column:
    return (col("wins") >= min_wins) & (100 * col("wins") >= min_percent * col("games"))


@frees_scratch
def one_sided_days(
    games: DataFrame,
    min_wins: int = ONE_SIDED_MIN_WINS,
    min_percent: int = ONE_SIDED_MIN_PERCENT,
) -> DataFrame:
    """Return the days on which one account repeatedly beat another, with their share of the loser's total losses."""

    def build_win_record(winner: str, loser: str) -> Column:
        columns = {
            "winner": f"player_{winner}",
            "loser": f"player_{loser}",
            "games": "games",
            "wins": f"{winner}_wins",
        }
        return struct(*(col(source).alias(name) for name, source in columns.items()))

    pairs = head_to_head_scores(filter_dated_games(games), by=["play_date"])
    daily_wins = pairs.select(
        "play_date",
        inline(array(build_win_record("a", "b"), build_win_record("b", "a"))),
    )
    daily_wins = materialize(daily_wins.where(col("wins") > 0))
    is_one_sided = _is_one_sided(min_wins, min_percent)
    losses = daily_wins.frame.groupBy("loser").agg(
        F.sum("wins").alias("losses"), bool_or(is_one_sided).alias("flagged")
    )
    flagged = lookup_join(
        daily_wins.where(is_one_sided), losses.where("flagged"), ["loser"], "inner"
    )
    return flagged.select(
        *daily_wins.frame.columns, (col("wins") / col("losses")).alias("loss_share")
    )


def _linear_ramp(value: Column, bounds: tuple[float, float]) -> Column:
    """Scale `value` linearly from `bounds` to [0, 1], clamping values outside the bounds."""
    return greatest(
        least((value - bounds[0]) / (bounds[1] - bounds[0]), lit(1.0)), lit(0.0)
    )


def _aggregate_win_edges(graph: PlayerGraph) -> MaterializedFrame:
    """Aggregate edges by winner `src` and loser `dst` into `wins`, `days` with a win and a `thrown` suspicion score."""
    rating_gap = coalesce(
        winner_value("white_rating", "black_rating")
        - loser_value("white_rating", "black_rating"),
        lit(0),
    )
    symmetric_edges = symmetrize_edges(
        graph.edges.where(~is_self_loop()).select(
            "src", "dst", "play_date", rating_gap.alias("gap")
        )
    )
    win_probability = tags.expected_points(
        when(col("forward"), col("gap")).otherwise(-col("gap"))
    )
    daily_stats = symmetric_edges.groupBy("src", "dst", "play_date").agg(
        count("*").alias("games"),
        count_if("forward").alias("wins"),
        F.sum(win_probability).alias("expected"),
        F.sum(win_probability * (1 - win_probability)).alias("variance"),
    )
    wins = F.sum("wins")
    one_sided_wins = F.sum(
        when(_is_one_sided() & col("play_date").isNotNull(), col("wins"))
    )
    # Add 1 to the variance so that a single upset is not flagged as an outlier.
    z_score = (wins - F.sum("expected")) / sqrt(F.sum("variance") + 1)
    thrown_score = greatest(
        try_divide(one_sided_wins, wins), _linear_ramp(z_score, _SURPRISE_RANGE)
    )
    aggregates = (
        wins.alias("wins"),
        count_if(col("wins") > 0).alias("days"),
        thrown_score.alias("thrown"),
    )
    return materialize(
        daily_stats.groupBy("src", "dst").agg(*aggregates).where("wins > 0")
    )


def _find_ring_edges(win_edges: MaterializedFrame) -> DataFrame:
    """Return the repeated-win edges (`src`, `dst`) within each strongly connected component, with a `ring` score.

    Accounts whose matches are mostly outside such edges are excluded, so hubs do not link rings to the wider graph.
    Two-account components may just be rivals, so their score is weighted by how concentrated their wins are in time.
    """
    is_repeated = col("wins") >= _MIN_RING_WINS
    wins = F.sum("wins")
    candidates = materialize(
        symmetrize_edges(win_edges.frame)
        .groupBy(col("src").alias("id"))
        .agg(
            wins.alias("matches"),
            F.sum(when(is_repeated, col("wins"))).alias("repeated"),
        )
        .where(col("repeated") >= _CLOSURE_RANGE[0] * col("matches"))
    )
    edges = materialize(
        RoleLookup(win_edges.where(is_repeated), ["src", "dst"]).attach(
            candidates.select("id"), "id", "inner"
        )
    )
    labels = materialize(
        strong_component_labels(
            materialize(
                rivalries_with_self_loops(PlayerGraph(candidates.frame, edges.frame))
            )
        )
    )
    labelled_edges = (
        RoleLookup(edges, ["src", "dst"])
        .attach(labels, "id")
        .withColumnRenamed("src_label", "label")
    )
    internal_edges = materialize(labelled_edges.where(col("label") == col("dst_label")))
    components = (
        candidates.frame.join(labels.frame, "id")
        .groupBy("label")
        .agg(count("*").alias("members"), F.sum("matches").alias("matches"))
        .join(
            internal_edges.frame.groupBy("label").agg((2 * wins).alias("inside")),
            "label",
        )
    )
    concentration = when(col("members") == 2, 1 - col("days") / col("wins")).otherwise(
        1
    )
    ring_score = (
        _linear_ramp(col("inside") / col("matches"), _CLOSURE_RANGE) * concentration
    )
    return lookup_join(internal_edges, components, ["label"]).select(
        "src", "dst", ring_score.alias("ring")
    )


@frees_scratch
def manipulation_scores(games: DataFrame) -> DataFrame:
    """Score each account from 0 to 1 for suspected strength score manipulation, with a breakdown by signal.

    Strength score flows from losers to winners. `thrown_share`, `feeder_share` and `ring_share` are the
    fractions of that inflow from runs of one-sided or improbable wins, from accounts that mostly lose to
    this one, and from win-trading rings. `manipulation_score` is the fraction flagged by any signal,
    discounted for small sample sizes. A high score warrants investigation but is not proof.
    """
    graph = build_player_graph(with_ratings(with_times(games)))
    strengths = pagerank(graph, {"strength": Walk(reverse=True)})
    win_edges = _aggregate_win_edges(graph)
    player_stats = (
        symmetrize_edges(win_edges.frame)
        .groupBy("dst")
        .agg(
            F.sum(when(col("forward"), col("wins"))).alias("losses"),
            F.sum("wins").alias("matches"),
        )
        .join(strengths.select(col("id").alias("dst"), "strength"), "dst")
    )
    loss_share = col("wins") / col("losses")
    win_rate = 1 - col("losses") / col("matches")
    inflow_edges = materialize(
        lookup_join(win_edges, player_stats, ["dst"], "inner").select(
            *win_edges.frame.columns,
            (loss_share * col("strength")).alias("inflow"),
            ((loss_share >= _FEEDER_LOSS_SHARE) & (win_rate <= _FEEDER_WIN_RATE))
            .cast("double")
            .alias("feeder"),
        )
    )
    scored_edges = inflow_edges.frame.join(
        _find_ring_edges(win_edges), ["src", "dst"], "left"
    )

    def compute_inflow_share(signal_score: Column) -> Column:
        return F.sum(signal_score * col("inflow")) / F.sum("inflow")

    signals = ("thrown", "feeder", "ring")
    suspicion = greatest(*signals)
    suspect_wins = F.sum(suspicion * col("wins"))
    account_scores = scored_edges.groupBy(col("src").alias("id")).agg(
        F.sum("wins").alias("wins"),
        *(
            compute_inflow_share(col(signal)).alias(f"{signal}_share")
            for signal in signals
        ),
        (
            compute_inflow_share(suspicion)
            * suspect_wins
            / (suspect_wins + _HALF_CONFIDENCE_WINS)
        ).alias("manipulation_score"),
    )
    return strengths.join(account_scores, "id", "left").drop("id").fillna(0)
