"""Degree and head-to-head loss statistics for the player graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gamerank.graph.adjacency import is_self_loop
from gamerank.graph.model import PlayerGraph
from gamerank.operators.games import matches, loser_value, winner_value
from gamerank.plans.scratch import materialize
from gamerank.plans.skew import with_group_aggregates


def degrees(graph: PlayerGraph) -> DataFrame:
    """Return each player's out-degree, in-degree and number of distinct opponents."""
    counts = (
        graph.rivalries()
        .groupBy(col("src").alias("id"))
        .agg(
            F.sum("won").alias("out_degree"),
            F.sum("lost").alias("in_degree"),
            count_if(~is_self_loop()).alias("opponents"),
        )
    )
    return graph.attach(counts).fillna(0)


def loss_shares(games: DataFrame) -> DataFrame:
    """Return the game count for each (loser, winner) pair and its share of the loser's total losses.

    This is the reversed graph keyed by name. The share is the fraction of the loser's strength score that
    flows to that winner.
    """
    pair_counts = materialize(
        matches(games)
        .select(
            loser_value("white", "black").alias("loser"),
            winner_value("white", "black").alias("winner"),
        )
        .groupBy("loser", "winner")
        .agg(count("*").alias("games"))
    )
    with_totals = with_group_aggregates(
        pair_counts, ["loser"], {"losses": F.sum("games")}
    )
    return with_totals.select(
        "loser", "winner", "games", (col("games") / col("losses")).alias("share")
    )
