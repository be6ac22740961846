"""Generators for a small edge-case dataset. All data, including the malformed records, is synthetic."""

from __future__ import annotations

import bz2
import datetime
import gzip
import random
from pathlib import Path

from gamerank.schema import GAME_TAGS, TAG_COLUMNS
from tests.support import make_game, write_data_dir

EDGE_CASE_NAMES = [
    *(
        "",
        " ",
        "?",
        "null",
        "NaN",
        "ann",
        "Ann",
        "ann ",
        " ann",
        "zoë",
        "zoë",
        "\U0001f434",
        "Ａ",
    ),
    *('say "hi"', "a,b", "back\\slash", '"', '""', "#1", "tab\t", "line break"),
]
_EDGE_CASE_VALUES = {
    "event": [
        "",
        "?",
        "Rated ",
        "Casual Blitz game",
        "World Blitz Ch",
        "Rated blitz game",
        "Rated Blitz960 game",
    ],
    "result": ["*", "", "1-0 ", "0-0"],
    "utc_date": [
        "????.??.??",
        "2023.02.29",
        "2024.02.29",
        "2024-03-05",
        "2024.3.5",
        "2024.03.05\n",
        "1969.12.31",
    ],
    "utc_time": ["24:00:00", "9:05:00", "12:00:60", "23:59:59", "12:00:00\n", ""],
    "white_elo": [
        "?",
        "",
        "1500?",
        "99999999999",
        " 1712",
        "0007",
        "9999",
        "١٥٠٠",
        "-5",
    ],
    "black_elo": ["?", "0", "1500\n", "+150"],
    "eco": ["?", "", "F00", "a00", "A000"],
    "opening": ["", "?", ": only a variation", 'The \\"Quoted\\", Gambit'],
    "time_control": ["-", "600", "300+", "1234567+0", "000060+01"],
    "termination": ["normal", "TIME FORFEIT", "Normal ", "", "Rules İnfraction"],
}
_START = datetime.datetime(2024, 3, 31, 20, tzinfo=datetime.timezone.utc)


def _generate_game(
    rng: random.Random, names: list[str], day_offsets: list[int]
) -> dict:
    start = _START + datetime.timedelta(
        days=rng.choice(day_offsets), seconds=rng.randrange(24) * 900 + rng.randrange(2)
    )
    category = rng.choice(
        ["Blitz", "Blitz", "Bullet", "Rapid", "Classical", "UltraBullet"]
    )
    row = make_game(
        "bot" if rng.random() < 0.4 else rng.choice(names),
        rng.choice([*names, "bot"]),
        rng.choice(["1-0", "1-0", "1-0", "0-1", "0-1", "1/2-1/2"]),
        event=f"Rated {category} {rng.choice(['game', 'game', 'tournament https://example.org/t/1'])}",
        utc_date=f"{start:%Y.%m.%d}",
        utc_time=f"{start:%H:%M:%S}",
        white_elo=str(rng.randrange(1300, 1900, 25)),
        black_elo=str(rng.randrange(1300, 1900, 25)),
        eco=f"{rng.choice('ABCDE')}0{rng.randrange(3)}",
        opening=f"Family {rng.randrange(4)}: Line {rng.randrange(4)}",
        time_control=rng.choice(["60+0", "180+2"]),
        termination=rng.choice(
            ["Normal", "Time forfeit", "Abandoned", "Rules infraction"]
        ),
    )
    for column in TAG_COLUMNS:
        if rng.random() < 0.06:
            row[column] = rng.choice([None, *_EDGE_CASE_VALUES.get(column, [])])
    return row


def _generate_raw_games(rng: random.Random) -> list[dict]:
    names = [*EDGE_CASE_NAMES, *(f"p{i}" for i in range(25))]
    rows = [
        _generate_game(rng, names, [-95, -31, -8, -1, 0, 0, 6, 29]) for _ in range(1200)
    ]
    rows += [{**make_game("p1", "p2"), "site": "copied"}] * 150
    rows += [make_game(f"chain{i + 1}", f"chain{i}" if i else "p3") for i in range(8)]
    rows += [make_game(f"ring{i}", f"ring{(i + 1) % 3}") for i in range(3)]
    rows += [
        make_game("loner", "loner"),
        make_game("idle", None),
        dict.fromkeys(TAG_COLUMNS),
    ]
    rng.shuffle(rows)
    sites = [None] * 40 + [f"s{i}" for i in range(1500)]
    return [
        {"game_id": (i - 5) * 2**33, "site": rng.choice(sites), **row}
        for i, row in enumerate(rows)
    ]


def _generate_game_feed(rng: random.Random) -> list[dict]:
    rows = [
        {
            **_generate_game(rng, ["", "ann", "Ann", "p1", f"guest{i}"], [0]),
            "delivery_id": i * 7,
            "received_at": _START
            + datetime.timedelta(
                hours=rng.randrange(10), microseconds=rng.randrange(2)
            ),
            "site": f"s{rng.randrange(1400, 1600)}",
            "revision": rng.choice([0, 1, 1, 1, 1, 2, 3]),
        }
        for i in range(400)
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def generate_archive_lines(rng: random.Random, n_games: int) -> list[str]:
    """Generate the lines of a PGN archive in which about a third of the games are malformed."""
    lines = rng.choice([[], [""], ['"A remark in quotes"', '[White "nobody"]']])
    for i in range(n_games):
        row = _generate_game(rng, EDGE_CASE_NAMES, [0])
        tags = {tag: row[column] for tag, column in GAME_TAGS.items()} | {
            "Site": f"g{i}",
            "EventDate": "?",
        }
        header = [
            f'[{tag} "{value.strip(chr(10))}"]'
            for tag, value in tags.items()
            if value is not None
        ]
        bad_lines = [
            '[White "second"]',
            '[White "]',
            '[Black "open',
            ' [Result "1-0"]',
            '[eco "A00"]',
            '[X_1 "a"] ',
        ]
        bad_lines += [
            "[Event unquoted]",
            "",
            '[Opening "a"] [ECO "b"]',
            '[Black "car\rriage"]',
        ]
        if rng.random() < 0.35:
            header.insert(rng.randrange(len(header) + 1), rng.choice(bad_lines))
        movetext = rng.choice(
            [
                ["1. e4 c5!? 2. Nf3 $2 d6 3. d4 cxd4 4. Nxd4 Nf6 5. Nc3 1-0"],
                ["1. e4 { a comment", '[Result "0-1"]', "} e5?! 2.Nf3 O-O 0-1"],
                ["1. d4{x}d5 a!b { never closed c4"],
                [
                    "1. e4 $2 { [%eval 0.2] [%clk 1:00:59] } 1... e5 {",
                    "[%clk 0:00:05] } 2. d4 { [%clk ?] } 1-0 {end}",
                ],
                ["*"],
                [],
            ]
        )
        lines += [
            *header,
            "",
            *movetext,
            *rng.choice([[""], [""], [], ["", "stray words", ""]]),
        ]
    return lines


def _generate_pgn_lines(rng: random.Random) -> list[dict]:
    rows = [
        {
            "line_id": (line_index * 3 + offset - 50) * 1_000_003,
            "file_name": f"month {offset}.pgn",
            "line": line,
        }
        for offset, n_games in enumerate([200, 30, 1])
        for line_index, line in enumerate(generate_archive_lines(rng, n_games))
    ]
    rng.shuffle(rows)
    return rows


def _generate_pgn_files(rng: random.Random) -> list[dict]:
    first_pgn = "\n".join(generate_archive_lines(rng, 40))
    second_pgn = "\n".join(generate_archive_lines(rng, 25))
    file_contents = {
        "b.pgn": first_pgn + "\n",
        "_copy [1] 100%+.pgn.gz": "﻿" + first_pgn.replace("\n", "\r\n") + "\r\n",
        "über:2.pgn.bz2": "﻿" + second_pgn[: second_pgn.rindex("[Result") + 5],
        ".reversed.pgn": "\n".join(reversed(first_pgn.split("\n"))) + "\n",
        "one game.pgn.bz2": '﻿[Event "Rated Blitz game"]\r\n[White "w"]\r\n[Black "b"]\r\n[Result "1-0"]',
        "cut in a line ending.pgn": '[Event "Rated Blitz game"]\r\n[White "w"]\r\r\n[Site "cut"]\r',
        "cut at a start.pgn": '[Event "Rated Blitz game"]\n\n*\n\n[Event ',
        "empty.pgn": "",
        "empty.pgn.gz": "",
        "only a mark.pgn.bz2": "﻿",
        "one empty line.pgn": "\n",
    }
    codecs = {".gz": gzip.compress, ".bz2": bz2.compress, ".pgn": bytes}
    return [
        {
            "file_name": name,
            "landed_at": _START,
            "content": codecs[Path(name).suffix](text.encode()),
        }
        for name, text in file_contents.items()
    ]


def write_edge_case_folder(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    requests = [
        ("2", "B"),
        ("02", "B"),
        ("6", "ALL_GAMES"),
        ("1", ""),
        ("3", "no/such event"),
        ("2", "b"),
    ]
    requests += [
        ("0", "B"),
        ("two", "B"),
        ("1234567890", "B"),
        ("3\n", "B"),
        (None, "B"),
        ("2", None),
    ]
    return write_data_dir(
        folder,
        raw_games=_generate_raw_games(rng),
        game_feed=_generate_game_feed(rng),
        pgn_lines=_generate_pgn_lines(rng),
        pgn_files=_generate_pgn_files(rng),
        ranking_requests=[
            {"request_id": request_id, "iterations": iterations, "on_event": selector}
            for request_id, (iterations, selector) in enumerate(requests)
        ],
    )
