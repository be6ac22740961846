"""Exact counts of games and active players over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from gamerank.functions import tags
from gamerank.operators.games import (
    filter_dated_games,
    players,
    filter_games_with_result,
    seats,
    filter_standard_games,
)
from gamerank.schema import BLACK, DRAW, STANDARD_CATEGORIES, WHITE

# Label for a rolled-up dimension in subtotal and grand total rows.
TOTAL_LABEL = "ALL"

_WINDOW_DAYS = {"day_players": 1, "week_players": 7, "month_players": 30}


def _category_winner_bit() -> Column:
    """Return a unique bit flag for each of the 12 combinations of standard category and winner."""
    category_index = array_position(lit(list(STANDARD_CATEGORIES)), col("category"))
    winner_index = array_position(lit([WHITE, BLACK, DRAW]), col("winner"))
    return call_function(
        "shiftleft", lit(1), (3 * category_index + winner_index).cast("int")
    )


def cube(games: DataFrame) -> DataFrame:
    """Count games and distinct players by month, standard category and winner, including all subtotals.

    A distinct count over a cube would shuffle every player eight times per cell. Instead, each player is
    reduced to a bitmask of the cells they played in, and each total counts the players whose mask overlaps its cells.
    """
    eligible_games = filter_dated_games(
        filter_standard_games(filter_games_with_result(games))
    ).withColumn("cell", _category_winner_bit())
    totals = (
        eligible_games.groupBy("month_no", "category", "winner", "cell")
        .count()
        .cube("month_no", "category", "winner")
        .agg(F.sum("count").alias("games"), bit_or("cell").alias("cells"))
    )
    mask_counts = (
        seats(eligible_games)
        .groupBy("name", "month_no")
        .agg(bit_or("cell").alias("cell"))
        .groupingSets([["name", "month_no"], ["name"]], "name", "month_no")
        .agg(bit_or("cell").alias("mask"))
        .groupBy("month_no", "mask")
        .count()
        # With 12 cells, the collected list has at most 4,096 masks per month.
        .groupBy(col("month_no").alias("masks_month"))
        .agg(collect_list(struct("mask", "count")).alias("masks"))
    )
    overlapping_masks = F.filter(
        "masks", lambda entry: entry["mask"].bitwiseAND(col("cells")) != 0
    )
    player_count = aggregate(
        overlapping_masks, lit(0).cast("long"), lambda acc, entry: acc + entry["count"]
    )
    return (
        totals.join(mask_counts, col("month_no").eqNullSafe(col("masks_month")), "left")
        .select(
            tags.month_label().alias("month"),
            "category",
            "winner",
            "games",
            player_count.alias("players"),
        )
        .fillna(TOTAL_LABEL)
        .fillna(0)
    )


def active_players(games: DataFrame) -> DataFrame:
    """Count daily, rolling 7-day and rolling 30-day active players, plus new players, for each date with games.

    Each active day counts toward a rolling window until the player's next active day or until it leaves the
    window. Distinct counts therefore reduce to sums, and no set of players is ever collected.
    """
    max_window_days = max(_WINDOW_DAYS.values())
    player_window = Window.partitionBy("name").orderBy("play_date")
    days_to_next = datediff(lead("play_date").over(player_window), "play_date")
    interval_counts = (
        players(filter_dated_games(games), ["play_date"])
        .withColumn("stay", least(days_to_next, lit(max_window_days)))
        .withColumn("is_new", lag("play_date").over(player_window).isNull())
        .groupBy("play_date", "stay")
        .agg(count("*").alias("players"), count_if("is_new").alias("newcomers"))
    )
    age = col("age")
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("stay") - 1)))
        .groupBy(date_add("play_date", age).alias("play_date"))
        .agg(
            *(
                F.sum(when(age < days, col("players"))).alias(name)
                for name, days in _WINDOW_DAYS.items()
            ),
            F.sum(when(age == 0, col("newcomers"))).alias("new_players"),
        )
        .where(col("day_players").isNotNull())
    )


def monthly_retention(games: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort of new players that is active in each later month."""
    first_month = F.min("month_no").over(Window.partitionBy("name"))
    counts = (
        players(filter_dated_games(games), ["month_no"])
        .withColumn("cohort_no", first_month)
        .groupBy(
            "cohort_no", (col("month_no") - col("cohort_no")).alias("months_since")
        )
        .agg(count("*").alias("active_players"))
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_players").over(Window.partitionBy("cohort_no"))
    return counts.select(
        tags.month_label("cohort_no").alias("cohort"),
        "months_since",
        "active_players",
        cohort_size.alias("cohort_players"),
        (col("active_players") / cohort_size).alias("retention"),
    )
