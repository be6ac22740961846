"""Constants shared by all jobs: tags, categories, results and published column names."""

from collections.abc import Iterable

# Maps the PGN tags that describe a game to their column names.
GAME_TAGS = {
    "Event": "event",
    "White": "white",
    "Black": "black",
    "Result": "result",
    "UTCDate": "utc_date",
    "UTCTime": "utc_time",
    "WhiteElo": "white_elo",
    "BlackElo": "black_elo",
    "ECO": "eco",
    "Opening": "opening",
    "TimeControl": "time_control",
    "Termination": "termination",
}
TAG_COLUMNS = tuple(GAME_TAGS.values())

# The tags required for ranking.
RANKING_TAGS = {tag: GAME_TAGS[tag] for tag in ("Event", "White", "Black", "Result")}
RANKING_COLUMNS = tuple(RANKING_TAGS.values())

# The time control categories published and ranked by default, and the selector that matches all four.
STANDARD_CATEGORIES = ("Classical", "Bullet", "Blitz", "Rapid")
ALL_GAMES = "ALL_GAMES"

# The first letters of the ECO opening codes A00 to E99.
OPENING_GROUPS = ("A", "B", "C", "D", "E")

# Values of the Result tag, and the winner codes derived from them.
WHITE_WON = "1-0"
BLACK_WON = "0-1"
DRAWN = "1/2-1/2"
UNFINISHED = "*"
WHITE, BLACK, DRAW = "W", "B", "D"

# Maps the columns of the published games table, in order, to their source columns.
# Consumers rely on these exact names, including the spelling "Wight" and the hyphen.
PUBLISHED_GAME_COLUMNS = {
    "Event": "category",
    "WightName": "white",
    "BlackName": "black",
    "Winner": "winner",
    "WightRating": "white_elo",
    "BlackRating": "black_elo",
    "ECO": "eco",
    "Opening": "opening",
    "time-control": "time_control",
    "Date": "utc_date",
    "Time": "utc_time",
    "Termination": "termination",
}

# The published score columns. The inner score is high for players who lose a lot,
# the outer score for players who beat strong players.
INNER_SCORE = "innerPRgraph"
OUTER_SCORE = "outerPRgraph"

# Maps each category in the wide ranking table to the suffix of its score columns.
WIDE_RANKING_SUFFIXES = {"Classical": "Class", "Bullet": "Bullet", "Blitz": "Blitz"}


def build_string_schema(columns: Iterable[str]) -> str:
    """Return a Spark DDL schema in which every column is a string."""
    return ", ".join(f"`{column}` string" for column in columns)
