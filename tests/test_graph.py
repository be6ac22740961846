"""Tests for player graph algorithms against brute-force references on small graphs."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from gamerank.graph import cohesion, communities, components, model, reach
from gamerank.graph.model import build_player_graph
from gamerank.sources.tables import raw_games
from tests import brute_force
from tests.support import (
    TEN_GAMES,
    assert_rows_equal,
    make_game,
    make_games_df,
    read_table,
)


def _chain_games(length: int, prefix: str = "c") -> list[dict]:
    return [
        make_game(f"{prefix}{step + 1:03}", f"{prefix}{step:03}")
        for step in range(length)
    ]


def _build_adjacency(rows: list[dict], directed: bool) -> dict[str, set[str]]:
    return brute_force.build_adjacency(
        brute_force.players(rows), brute_force.build_win_edges(rows), directed
    )


def test_player_ids_are_unique_after_hash_collision(spark, monkeypatch):
    original_seeded_id = model.seeded_id

    def collide_on_first_seed(seed, by=()):
        return (
            original_seeded_id(seed, by)
            if seed
            else lambda name: F.length(name).cast("long")
        )

    monkeypatch.setattr(model, "seeded_id", collide_on_first_seed)
    assert (
        build_player_graph(make_games_df(spark, TEN_GAMES))
        .vertices.select("id")
        .distinct()
        .count()
        == 6
    )


def test_connected_components_handles_long_chain(spark):
    rows = [*_chain_games(999), make_game("x", "y"), make_game("alone", "alone")]
    components_df = components.connected_components(
        build_player_graph(make_games_df(spark, rows))
    )
    assert_rows_equal(
        components_df.select("component", "members").distinct(),
        [("c000", 1000), ("x", 2), ("alone", 1)],
    )


def test_strongly_connected_components_of_sparse_graph(spark):
    rng = random.Random(4)
    rows = [
        make_game(f"p{rng.randrange(70)}", f"p{rng.randrange(70)}") for _ in range(90)
    ]
    rows += [
        *_chain_games(25, "ring"),
        make_game("ring000", "ring025"),
        *_chain_games(12),
    ]
    rows += [
        make_game(f"c{step:03}", f"twin{step}", result)
        for step in range(12)
        for result in ("1-0", "0-1")
    ]
    adjacency = _build_adjacency(rows, directed=True)
    reachable = {
        name: brute_force.find_reachable(adjacency, name, len(adjacency))
        for name in adjacency
    }
    scc_by_player = {
        name: {other for other in reachable[name] if name in reachable[other]}
        for name in adjacency
    }
    expected = [
        (
            name,
            min(scc),
            len(scc),
            not any(adjacency[other] & scc for other in adjacency.keys() - scc),
        )
        for name, scc in scc_by_player.items()
    ]
    assert_rows_equal(
        components.mutual_win_groups(build_player_graph(make_games_df(spark, rows))),
        expected,
    )


def test_distance_to_champion_has_no_depth_limit(spark):
    rows = [*_chain_games(17), *[make_game("c000", "beaten")] * 2]
    expected = [
        (f"c{step:03}", step, f"c{step - 1:03}" if step else None) for step in range(18)
    ]
    assert_rows_equal(
        reach.distance_to_champion(build_player_graph(make_games_df(spark, rows))),
        [*expected, ("beaten", None, None)],
    )


def test_champion_is_first_name_in_sort_order_when_no_wins(spark):
    graph = build_player_graph(
        make_games_df(spark, [make_game("bob", "ann", "1/2-1/2")])
    )
    assert_rows_equal(
        reach.distance_to_champion(graph), [("ann", 0, None), ("bob", None, None)]
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_core_numbers(spark, request, folder):
    if folder == "awkward_dir":
        request.getfixturevalue("as_if_large")
    data_dir = request.getfixturevalue(folder)
    adjacency = _build_adjacency(read_table(data_dir, "raw_games"), directed=False)
    expected = [
        (name, len(adjacency[name]), core)
        for name, core in brute_force.core_numbers(adjacency).items()
    ]
    assert_rows_equal(
        cohesion.core_numbers(build_player_graph(raw_games(spark, data_dir))), expected
    )


def test_core_numbers_of_clique_with_attached_chain(spark):
    clique = [
        make_game(*pair)
        for pair in itertools.combinations(["c000", "w", "x", "y", "z"], 2)
    ]
    cores_df = cohesion.core_numbers(
        build_player_graph(make_games_df(spark, [*clique, *_chain_games(22)]))
    )
    assert_rows_equal(cores_df.groupBy("core").count(), [(4, 5), (1, 22)])


@pytest.mark.parametrize(
    ("module", "job"), [(cohesion, "core_numbers"), (reach, "distance_to_champion")]
)
def test_later_iterations_over_chain_skip_dense_core_edges(
    spark, monkeypatch, module, job
):
    core_games = [
        make_game(*pair)
        for pair in itertools.permutations(
            ["c000", *(f"core{n}" for n in range(29))], 2
        )
    ]
    monkeypatch.setattr(
        module,
        "open_adjacency",
        adjacency_spy := mock.Mock(wraps=module.open_adjacency),
    )
    getattr(module, job)(
        build_player_graph(make_games_df(spark, [*core_games, *_chain_games(8)]))
    )
    first_row_count, *later_row_counts = (
        call.args[0].rows for call in adjacency_spy.call_args_list
    )
    assert (
        first_row_count > len(core_games)
        and later_row_counts
        and max(later_row_counts) < 30
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_reach_is_exact_for_one_hop_and_approximate_for_multiple_hops(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    adjacency = _build_adjacency(read_table(data_dir, "raw_games"), directed=True)
    estimates = reach.approximate_reach(
        build_player_graph(raw_games(spark, data_dir))
    ).collect()
    assert sorted(row.name for row in estimates) == sorted(adjacency)
    for name, *counts in estimates:
        exact_counts = [
            len(brute_force.find_reachable(adjacency, name, hops)) for hops in (1, 2, 3)
        ]
        assert counts[0] == exact_counts[0] and counts == sorted(counts)
        assert counts == pytest.approx(exact_counts, rel=0.1, abs=2)


def test_reach_stays_within_tolerance_with_large_graph_sketch_merging(
    spark, medium_dir, as_if_large
):
    adjacency = _build_adjacency(read_table(medium_dir, "raw_games"), directed=True)
    estimates = reach.approximate_reach(
        build_player_graph(raw_games(spark, medium_dir))
    ).collect()
    assert sorted(row.name for row in estimates) == sorted(adjacency)
    for name, *counts in estimates:
        exact_counts = [
            len(brute_force.find_reachable(adjacency, name, hops)) for hops in (1, 2, 3)
        ]
        assert counts[0] == exact_counts[0] and counts == pytest.approx(
            exact_counts, rel=0.1, abs=2
        )


def test_find_communities_detects_clubs_despite_hub_vertex(spark, either_size):
    rng = random.Random(5)
    clubs = [{f"{club}{index}" for index in range(12)} for club in "abcdef"]
    all_players = sorted(set().union(*clubs))
    intra_club_pairs = [
        pair for club in clubs for pair in itertools.combinations(sorted(club), 2)
    ]
    rows = [make_game(*pair, "*") for pair in intra_club_pairs if rng.random() < 0.7]
    rows += [make_game(*rng.sample(all_players, 2)) for _ in range(25)]
    rows += [make_game("bot", name) for name in all_players * 2]
    rows += [make_game("", ""), make_game("idle", None)]

    members_by_community = defaultdict(set)
    for row in communities.find_communities(make_games_df(spark, rows)).collect():
        members_by_community[row.community, row.members].add(row.name)
    assert all(
        (min(names), len(names)) == label
        for label, names in members_by_community.items()
    )
    without_bot = [
        names - {"bot"} for names in members_by_community.values() if names != {"bot"}
    ]
    assert sorted(without_bot, key=min) == [{""}, *clubs, {"idle"}]


def test_sample_communities_are_cohesive_and_bounded_in_size(spark, medium_dir):
    rows = communities.find_communities(raw_games(spark, medium_dir)).collect()
    assert sum(row.inside_share > 0.5 for row in rows) >= 0.25 * len(rows)
    assert sum(row.inside_share > 0.35 for row in rows) >= 0.9 * len(rows)
    assert max(row.members for row in rows) < 0.2 * len(rows)
