"""Transform raw games with string tags into the base views shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_seconds,
    when,
)

from gamerank.functions import tags
from gamerank.functions.evaluation import evaluate_once
from gamerank.schema import (
    ALL_GAMES,
    BLACK_WON,
    PUBLISHED_GAME_COLUMNS,
    TAG_COLUMNS,
    WHITE,
    WHITE_WON,
)

# Maps each outcome count column to the points awarded for that outcome.
OUTCOME_POINTS = {"wins": 1.0, "draws": 0.5, "losses": 0.0}


def with_category(games: DataFrame) -> DataFrame:
    """Add `category`, the game speed parsed from the event tag."""
    return games.withColumn("category", tags.category())


def with_winner(games: DataFrame) -> DataFrame:
    """Add `winner`: W, B or D."""
    return games.withColumn("winner", tags.parse_winner())


def _rating_columns() -> dict[str, Column]:
    return {
        "white_rating": tags.parse_rating("white_elo"),
        "black_rating": tags.parse_rating("black_elo"),
    }


def with_ratings(games: DataFrame) -> DataFrame:
    """Add numeric `white_rating` and `black_rating`. Unparseable values become null."""
    return games.withColumns(_rating_columns())


def with_times(games: DataFrame) -> DataFrame:
    """Add `play_date`, `month_no` and `start` (epoch seconds). Unparseable values become null."""
    date = col("play_date")
    return games.withColumn("play_date", tags.parse_date()).withColumns(
        {"month_no": tags.month_number(date), "start": tags.to_epoch_seconds(date)}
    )


def filter_standard_games(games: DataFrame) -> DataFrame:
    """Keep Classical, Bullet, Blitz and Rapid games and add `category`."""
    return with_category(games).where(tags.is_standard())


def select_games(games: DataFrame, selector: str) -> DataFrame:
    """Keep games whose `category` starts with `selector`; `ALL_GAMES` selects all standard games."""
    return with_category(games).where(tags.matches_selector(selector))


def filter_decisive_games(games: DataFrame) -> DataFrame:
    """Keep games won by either side and add `winner`."""
    return with_winner(games.where(col("result").isin(WHITE_WON, BLACK_WON)))


def filter_games_with_result(games: DataFrame) -> DataFrame:
    """Keep games with a non-null result and add `winner`."""
    return with_winner(games.where(col("result").isNotNull()))


def filter_rated_games(games: DataFrame) -> DataFrame:
    """Keep games with two valid ratings and add the same columns as `with_ratings`."""
    return games.select("*", evaluate_once(**_rating_columns())).dropna(
        subset=list(_rating_columns())
    )


def rating_band(width: int) -> Column:
    """Return the mean of a rated game's two ratings, rounded down to a multiple of `width`."""
    return tags.round_down((col("white_rating") + col("black_rating")) / 2, width)


def filter_dated_games(games: DataFrame) -> DataFrame:
    """Keep games with a valid date and add `play_date` and `month_no`."""
    dated_games = games.select("*", evaluate_once(play_date=tags.parse_date())).dropna(
        subset="play_date"
    )
    return dated_games.withColumn("month_no", tags.month_number(col("play_date")))


def filter_timed_games(games: DataFrame) -> DataFrame:
    """Apply `filter_dated_games`, keep games with a valid time of day and add `start` (epoch seconds)."""
    start = tags.to_epoch_seconds(col("play_date"))
    return (
        filter_dated_games(games)
        .select("*", evaluate_once(start=start))
        .dropna(subset="start")
    )


def filter_two_player_games(games: DataFrame) -> DataFrame:
    """Keep games with two distinct, non-null player names."""
    return games.where(col("white") != col("black"))


def matches(games: DataFrame, selector: str = ALL_GAMES) -> DataFrame:
    """Return the games used for ranking: decisive games that match `selector` and have both player names."""
    named_games = games.where(col("white").isNotNull() & col("black").isNotNull())
    return filter_decisive_games(select_games(named_games, selector))


def winner_value(white_column: str, black_column: str) -> Column:
    """Return whichever of the two columns belongs to the winner of a decisive game."""
    return when(col("winner") == WHITE, col(white_column)).otherwise(col(black_column))


def loser_value(white_column: str, black_column: str) -> Column:
    """Return whichever of the two columns belongs to the loser of a decisive game."""
    return winner_value(black_column, white_column)


def players(games: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct player `name` from either side, per `group_by` group. Names are compared exactly."""
    names = games.select(*group_by, explode(array("white", "black")).alias("name"))
    return names.where(col("name").isNotNull()).distinct()


def _player_value(white_value: Column, black_value: Column) -> Column:
    return when(col("is_black"), black_value).otherwise(white_value)


def side_name() -> Column:
    """Return the side label, white or black, for a row from `explode_sides`."""
    return _player_value(lit("white"), lit("black"))


def explode_sides(games: DataFrame) -> DataFrame:
    """Explode each game into two rows, one from each player's perspective.

    Adds `is_black`, `name`, `opponent`, `points` and, if the games have ratings, `rating` and
    `opponent_rating`. Spark prunes any of these columns that are unused downstream.
    """
    white = col("white")
    black = col("black")
    white_points = tags.white_points()
    columns = {
        "name": _player_value(white, black),
        "opponent": _player_value(black, white),
        "points": _player_value(white_points, 1 - white_points),
    }
    if "white_elo" in games.columns:
        games = with_ratings(games)
        ratings = (col("white_rating"), col("black_rating"))
        columns |= {
            "rating": _player_value(*ratings),
            "opponent_rating": _player_value(*reversed(ratings)),
        }
    return games.withColumn("is_black", explode(lit([False, True]))).withColumns(
        columns
    )


def seats(games: DataFrame) -> DataFrame:
    """Return one row (seat) per game side with a non-null player name. A self-play game yields two seats."""
    return explode_sides(games).where(col("name").isNotNull())


def outcome_aggregates() -> list[Column]:
    """Return the `games`, `wins`, `draws` and `losses` aggregates for seats with a result."""
    counts = [
        count_if(col("points") == points).alias(name)
        for name, points in OUTCOME_POINTS.items()
    ]
    return [count("*").alias("games"), *counts]


def to_published_games(games: DataFrame) -> DataFrame:
    """Build the games table: standard games with all twelve tags, including draws, as string columns."""
    complete_games = with_winner(
        filter_standard_games(games.dropna(subset=list(TAG_COLUMNS)))
    )
    # No values are null here; coalesce only marks the columns as non-nullable for the sink.
    return complete_games.select(
        *(
            coalesce(source, lit("")).alias(column)
            for column, source in PUBLISHED_GAME_COLUMNS.items()
        )
    )


def to_typed_games(games: DataFrame) -> DataFrame:
    """Parse tags into timestamps, numbers and categories. Invalid values become null; no rows are dropped."""
    return with_ratings(with_times(games)).select(
        "game_id",
        tags.month_label().alias("month"),
        timestamp_seconds("start").alias("started_at"),
        tags.category().alias("category"),
        "white",
        "black",
        tags.parse_winner().alias("winner"),
        "white_rating",
        "black_rating",
        tags.base_seconds().alias("base_seconds"),
        tags.increment_seconds().alias("increment_seconds"),
    )
