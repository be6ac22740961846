"""Incremental ingestion of uploaded archives into the games table, avoiding a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gamerank.operators.games import to_published_games
from gamerank.schema import PUBLISHED_GAME_COLUMNS, build_string_schema
from gamerank.sources.uploads import UploadedArchive
from gamerank.streaming.base import AppendJob


class UploadedGames(AppendJob):
    """Builds the published games table from a stream of uploads. Each upload is parsed and appended exactly once."""

    schema = build_string_schema(PUBLISHED_GAME_COLUMNS)

    def additions(self, feed: DataFrame) -> DataFrame:
        return to_published_games(UploadedArchive(feed).games())
