"""Format conversations for training, with a loss flag on every segment and validation of the role order.

The role state machine depends only on the previous role. A very long conversation can therefore be split by turn
number into chunks (the `stretch` column) that are formatted in separate tasks, each given only the preceding role.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lag, lead, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from gamerank.llm.chat_templates import (
    END,
    INSTRUCT,
    START,
    ChatTemplate,
    Segment,
    State,
)

_ROWS_PER_BATCH = 64
_PART_CHARS = 1 << 18
_LAST_CHUNK_ID = 2**63 - 1

_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
_PART_KEY = [("conv_id", pa.int64()), ("stretch", pa.int64()), ("part", pa.int64())]
_PART_SCHEMA = pa.schema(
    [
        *_PART_KEY,
        ("is_whole", pa.bool_()),
        ("segments", _SEGMENTS),
        ("problems", pa.list_(pa.string())),
    ]
)
_DIGEST_TYPE = pa.struct(
    [
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_problems", pa.int64()),
    ]
)
_DIGESTED_SCHEMA = _PART_SCHEMA.append(pa.field("digest", _DIGEST_TYPE))


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows, as dicts, through a generator."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = transform(row for rows in slices for row in rows.to_pylist())
        while output_rows := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _validate_role_transition(
    template: ChatTemplate, state: State, next_state: State
) -> list[str]:
    labels = {START: "the start", END: "the end"}
    if template.allows(state, next_state):
        return []
    return [
        f"{labels.get(next_state, repr(next_state))} may not follow {labels.get(state, repr(state))}"
    ]


def _format_chunk(template: ChatTemplate, rows: Iterable[dict]) -> Iterator[dict]:
    """Format one chunk's turns and validate its role transitions. The boundary row, if any, must come first."""
    state, is_whole, is_last = START, True, True
    segments, errors, n_chars = [], [], 0
    for row in rows:
        if boundary := row["border"]:
            state = (
                START if boundary["role_before"] is None else boundary["role_before"]
            )
            is_whole, is_last = False, boundary["is_last"]
            continue
        if n_chars >= _PART_CHARS:
            yield {"is_whole": False, "segments": segments, "problems": errors}
            segments = []
            errors = []
            n_chars = 0
            is_whole = False
        opening = [Segment(template.opening, False)] if state == START else []
        for segment in (*opening, *template.segments(row["role"], row["text"])):
            if segment.text:
                segments.append(segment)
                n_chars += len(segment.text)
        errors += _validate_role_transition(template, state, row["role"])
        state = row["role"]
    if is_last:
        errors += _validate_role_transition(template, state, END)
    yield {"is_whole": is_whole, "segments": segments, "problems": errors}


def _format_chunks(template: ChatTemplate, rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, chunk_id), turns in itertools.groupby(
        rows, itemgetter("conv_id", "stretch")
    ):
        for part_id, formatted in enumerate(_format_chunk(template, turns)):
            yield {
                "conv_id": conv_id,
                "stretch": chunk_id,
                "part": part_id,
                **formatted,
            }


def _chunk_boundaries(turns_df: DataFrame) -> DataFrame:
    """Return a boundary row per chunk of each multi-chunk conversation, with the previous role and an is-last flag."""
    last_roles_df = turns_df.groupBy("conv_id", "stretch").agg(
        F.max(struct("turn", "role"))["role"].alias("last_role")
    )
    window = Window.partitionBy("conv_id").orderBy("stretch")
    prev_role = lag("last_role").over(window)
    is_last = lead("stretch").over(window).isNull()
    boundary = struct(prev_role.alias("role_before"), is_last.alias("is_last")).alias(
        "border"
    )
    return last_roles_df.select("conv_id", "stretch", boundary).where(
        "border.role_before IS NOT NULL OR NOT border.is_last"
    )


def format_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    stretch_turns: int = 4096,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into `segments`, each with a `text` and a `loss` flag.

    A conversation normally produces one row, with `is_whole` set. If its turn numbers cross a multiple of
    `stretch_turns` or its text is very long, it is split between turns into rows ordered by `stretch` and `part`.
    Conversations that violate the template's role order are still formatted, with the errors listed in `problems`.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored.
    """
    turns_df = conversations_df.select(
        *(col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    ).withColumn(
        "stretch", coalesce(expr(f"turn div {stretch_turns:d}"), lit(_LAST_CHUNK_ID))
    )
    sorted_df = (
        turns_df.unionByName(_chunk_boundaries(turns_df), allowMissingColumns=True)
        .repartition("conv_id", "stretch")
        .sortWithinPartitions(
            "conv_id", "stretch", isnull("border"), "turn", "role", "text"
        )
    )
    return _map_rows(sorted_df, partial(_format_chunks, template), _PART_SCHEMA)


def _compute_digest(template: ChatTemplate, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_problems"), 0
    )
    for part in parts:
        formatted = "".join(segment["text"] for segment in part["segments"])
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        loss_text = "".join(
            template.unescaped(segment["text"])
            for segment in part["segments"]
            if segment["loss"]
        )
        loss_hash.update(loss_text.encode())
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["n_problems"] += len(part["problems"])
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_formatted(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse formatted conversations and compute digests for verifying that turns round-trip and loss masks are correct.

    Returns one row per `conv_id` with: `n_turns`; `turns_sha256` over each turn's role, newline, text and newline;
    `loss_chars` and `loss_sha256` over the unescaped text included in the loss; `formatted_chars`; and `n_problems`.
    Single-row conversations are hashed before the shuffle. Only the parts of split conversations are shuffled in full,
    and they are then hashed incrementally.
    """

    def digest_unsplit(parts: Iterator[dict]) -> Iterator[dict]:
        for part in parts:
            yield (
                {
                    "conv_id": part["conv_id"],
                    "digest": _compute_digest(template, [part]),
                }
                if part["is_whole"]
                else part
            )

    def digest_split(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, digest), parts in itertools.groupby(
            rows, itemgetter("conv_id", "digest")
        ):
            yield {
                "conv_id": conv_id,
                "digest": digest or _compute_digest(template, parts),
            }

    partial_digests_df = _map_rows(
        formatted_df.select(_PART_SCHEMA.names), digest_unsplit, _DIGESTED_SCHEMA
    )
    sorted_df = partial_digests_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "part"
    )
    return _map_rows(sorted_df, digest_split, _DIGESTED_SCHEMA).select(
        "conv_id", "digest.*"
    )
