"""Deduplicate games and apply corrections, using `site` as the game key.

Heavily duplicated games are pre-aggregated before the shuffle to avoid skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from gamerank.plans.skew import find_hot_key_hashes, key_hash
from gamerank.schema import TAG_COLUMNS, build_string_schema
from gamerank.sinks.keyed import KeyedTable

# Sort key for the deliveries of a game; the delivery with the highest key is the latest.
DELIVERY_ORDER = ("revision", "delivery_id")

ARCHIVE_REVISION = 1


def get_latest_deliveries(
    feed: DataFrame, columns: Sequence[str] = TAG_COLUMNS
) -> DataFrame:
    """Return the `DELIVERY_ORDER` fields and `columns` of the latest delivery for each site."""
    # Grouping by site alone lets a downstream join on site reuse the partitioning.
    return (
        feed.groupBy("site")
        .agg(F.max(struct(*DELIVERY_ORDER, *columns)).alias("row"))
        .select("site", "row.*")
    )


def is_later_than(earlier: Column) -> Column:
    """Check whether a delivery supersedes `earlier`, a nullable struct with the `DELIVERY_ORDER` fields."""
    return earlier.isNull() | (
        struct(*DELIVERY_ORDER) > struct(*(earlier[c].alias(c) for c in DELIVERY_ORDER))
    )


def get_latest_copies(
    games: DataFrame, buckets: int | None = None, **aggregates: Column
) -> DataFrame:
    """Return the copy of each game with the highest `game_id`, with `aggregates` computed over all its copies.

    Rows with a null site are treated as distinct games. Rows are shuffled once. If `buckets` is set, they are
    repartitioned by site alone into that many partitions, to match a table bucketed by site.
    """
    has_site = col("site").isNotNull()
    dedup_keys = ("site", when(~has_site, col("game_id")))
    all_aggs = {"last_id": F.max("game_id"), **aggregates}
    agg_columns = {
        name: agg.over(Window.partitionBy(*dedup_keys))
        for name, agg in all_aggs.items()
    }

    candidates = games
    if hot_hashes := find_hot_key_hashes(
        games.where(has_site), ["site"], games.count()
    ):
        # Safe to broadcast: there are at most about two hot sites per shuffle partition, regardless of input size.
        hot_sites = games.where(has_site & key_hash(["site"]).isin(hot_hashes)).groupBy(
            "site"
        )
        hot_site_stats = hot_sites.agg(
            struct(*(agg.alias(name) for name, agg in all_aggs.items())).alias("hot")
        )
        candidates = games.join(broadcast(hot_site_stats), "site", "left")
        candidates = candidates.where(
            col("game_id") == coalesce("hot.last_id", "game_id")
        )
        agg_columns = {
            name: when(isnull("hot"), value).otherwise(col("hot")[name])
            for name, value in agg_columns.items()
        }

    # Repartition first so the derived inputs to the aggregates are not shuffled.
    partitioned = (
        candidates.repartition(buckets, "site")
        if buckets
        else candidates.repartition(*dedup_keys)
    )
    return (
        partitioned.withColumns(agg_columns)
        .where(col("game_id") == col("last_id"))
        .select(*games.columns, *aggregates)
    )


def deduplicate(games: DataFrame) -> DataFrame:
    """Keep the latest copy of each game, adding a `copies` count and a `conflicting` flag for differing tags."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*TAG_COLUMNS, *map(isnull, TAG_COLUMNS))
    latest_copies = get_latest_copies(
        games, copies=count("*"), least=F.min(row_hash), greatest=F.max(row_hash)
    )
    has_conflict = col("least") != col("greatest")
    return latest_copies.select(
        "game_id", "site", *TAG_COLUMNS, "copies", has_conflict.alias("conflicting")
    )


class GameStore:
    """A versioned table of games keyed by site, with the given tag `columns` and a merge `action`.

    The action is `kept` (unchanged from the archive), `updated` (corrected) or `inserted` (only in the feed).
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = TAG_COLUMNS
    ):
        schema = f"site string, action string, revision int, delivery_id bigint, {build_string_schema(columns)}"
        self._table = KeyedTable(spark, path, schema, ["site"], join_in_place=True)
        self._columns = columns

    def load_archive(self, games: DataFrame) -> None:
        """Initialize the store with the latest copy of each archived game. No-op if already initialized."""
        if self._table.next_version() > 0:
            return
        archived = get_latest_copies(
            games.where(col("site").isNotNull()), buckets=self._table.buckets
        ).withColumns(
            {
                "action": lit("kept"),
                "revision": lit(ARCHIVE_REVISION),
                "delivery_id": lit(None).cast("long"),
            }
        )
        self._table.replace(archived, version=0)

    def merge(self, feed: DataFrame) -> None:
        """Upsert new and updated games from `feed` as the next version, without rewriting other games."""
        self.write(self.news(feed), self._table.next_version())

    def news(self, feed: DataFrame, before: int | None = None) -> DataFrame:
        """Return the games in `feed` that are new or supersede a stored game, with the previous row in `replaced`."""
        stored = self._table.read_matching(feed, before)
        # Keep the sort key in a separate column so the stored tags can be pruned if the caller does not use them.
        previous = stored.select(
            "site",
            struct(*DELIVERY_ORDER).alias("stored_order"),
            struct("action", *DELIVERY_ORDER, *self._columns).alias("replaced"),
        )
        incoming = get_latest_deliveries(feed, self._columns).join(
            previous, "site", "left"
        )
        supersedes = when(
            col("replaced.action") == "kept", col("revision") > ARCHIVE_REVISION
        ).otherwise(is_later_than(col("stored_order")))
        action = when(
            col("replaced.action").isin("kept", "updated"), "updated"
        ).otherwise("inserted")
        return (
            incoming.where(supersedes).withColumn("action", action).drop("stored_order")
        )

    def write(self, changes: DataFrame, version: int) -> None:
        """Upsert `changes` as the given version. No-op if that version is already written."""
        self._table.upsert(changes, version)

    def games(self) -> DataFrame:
        """Return the current version of every game."""
        return self._table.read().drop("delivery_id")
