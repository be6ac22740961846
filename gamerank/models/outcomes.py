"""Predict game outcomes from pre-game features."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
)

from gamerank.functions import tags
from gamerank.operators.games import (
    filter_dated_games,
    filter_games_with_result,
    seats,
    with_category,
    with_ratings,
)
from gamerank.plans.scratch import MaterializedFrame, materialize
from gamerank.plans.skew import RoleLookup
from gamerank.schema import BLACK, DRAW, STANDARD_CATEGORIES, WHITE

_PROBABILITY_COLUMNS = {WHITE: "p_white", BLACK: "p_black", DRAW: "p_draw"}
_RATING_SCALE = 400
# Scaled rating gaps above this limit are more often data entry errors than real differences.
_MAX_SCALED_GAP = 3.0
_MIN_PROBABILITY = 1e-6


def _scale_rating_gap(rating_gap: Column) -> Column:
    return greatest(
        least(rating_gap / _RATING_SCALE, lit(_MAX_SCALED_GAP)), lit(-_MAX_SCALED_GAP)
    )


def _with_features(
    games: DataFrame, player_stats: MaterializedFrame, in_records: bool
) -> DataFrame:
    """Build a `features` array. With `in_records`, exclude each game from its players' form to avoid target leakage."""
    default_rating = lit(player_stats.metrics["typical_rating"] or 0.0)
    rating, avg_rating, form = {}, {}, {}
    for side, points in (
        ("white", tags.white_points()),
        ("black", 1 - tags.white_points()),
    ):
        rating[side] = coalesce(f"{side}_rating", f"{side}_usual", default_rating)
        avg_rating[side] = coalesce(f"{side}_usual", rating[side])
        total_points = col(f"{side}_points") - (points if in_records else 0)
        game_count = col(f"{side}_games") - (1 if in_records else 0)
        form[side] = coalesce(
            log((total_points + 2) / (game_count - total_points + 2)), lit(0.0)
        )
    scaled_gap = _scale_rating_gap(rating["white"] - rating["black"])
    features = array(
        scaled_gap,
        F.abs(scaled_gap),
        _scale_rating_gap((rating["white"] + rating["black"]) / 2 - default_rating),
        _scale_rating_gap(avg_rating["white"] - avg_rating["black"]) - scaled_gap,
        form["white"] - form["black"],
        log1p(coalesce(tags.base_seconds(), lit(0))),
        *(
            col("category").eqNullSafe(category).cast("double")
            for category in STANDARD_CATEGORIES
        ),
    )
    inputs = games.select(
        "game_id",
        "event",
        "white",
        "black",
        "white_elo",
        "black_elo",
        "time_control",
        "result",
    )
    games_with_stats = RoleLookup(inputs, ["white", "black"]).attach(
        player_stats, "name"
    )
    return with_ratings(with_category(games_with_stats)).select(
        "game_id", tags.parse_winner().alias("winner"), features.alias("features")
    )


def predict_outcomes(games: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on games before the cutoff and predict outcome probabilities for games on or after it.

    The model is a multinomial logistic regression on both ratings, both players' historical ratings and
    results, the category and the time control. Missing ratings are imputed with the player's average.
    """
    dated_games = filter_dated_games(filter_games_with_result(games))
    is_before_cutoff = tags.is_before(cutoff)
    player_stats = materialize(
        seats(dated_games.where(is_before_cutoff))
        .groupBy("name")
        .agg(
            avg("rating").alias("usual"),
            count("*").alias("games"),
            F.sum("points").alias("points"),
        ),
        {"typical_rating": avg("usual")},
    )
    label = array_position(lit(list(_PROBABILITY_COLUMNS)), col("winner")) - 1
    train_set = materialize(
        _with_features(
            dated_games.where(is_before_cutoff), player_stats, in_records=True
        ).select("winner", "features"),
        {"width": F.max(size("features"))},
    )
    test_set = _with_features(
        dated_games.where(~is_before_cutoff), player_stats, in_records=False
    )
    if not train_set.rows:
        return test_set.select(
            "game_id",
            "winner",
            *(lit(1 / 3).alias(name) for name in _PROBABILITY_COLUMNS.values()),
        )

    # Add one all-zero example per class as a prior, so unseen outcomes keep a nonzero probability.
    prior = games.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(_PROBABILITY_COLUMNS))).alias("winner"),
        array_repeat(lit(0.0), train_set.metrics["width"]).alias("features"),
    )
    feature_vector = array_to_vector(col("features"))
    model = LogisticRegression(family="multinomial", regParam=1e-4, tol=1e-5).fit(
        train_set.frame.unionByName(prior).withColumns(
            {"label": label, "features": feature_vector}
        )
    )
    probabilities = vector_to_array(col("probability"))
    smoothed = (
        probabilities[index] * (1 - 3 * _MIN_PROBABILITY) + _MIN_PROBABILITY
        for index in range(3)
    )
    return model.transform(test_set.withColumn("features", feature_vector)).select(
        "game_id",
        "winner",
        *(
            prob.alias(name)
            for prob, name in zip(smoothed, _PROBABILITY_COLUMNS.values())
        ),
    )
