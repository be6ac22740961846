"""Declarative chat templates that define turn markers, loss masking and allowed role transitions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

# Sentinel states of the role state machine. Roles are strings, so they cannot collide with these.
START, END = 0, 1
State = str | int

# An optional system turn, then alternating user and assistant turns, ending with the assistant.
ALTERNATING_ROLES: Mapping[State, frozenset[State]] = {
    START: frozenset({"system", "user"}),
    "system": frozenset({"user"}),
    "user": frozenset({"assistant"}),
    "assistant": frozenset({"user", END}),
}


class Segment(NamedTuple):
    """A span of formatted text and whether it is included in the training loss."""

    text: str
    loss: bool


@dataclass(frozen=True)
class TurnFormat:
    """The markers around a turn's text, and whether the text and the suffix are included in the loss."""

    prefix: str
    suffix: str
    loss: bool = False
    suffix_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that can be parsed unambiguously.

    Every marker starts with one of the control strings in `controls`. These never appear in escaped content: `escape`
    is doubled, and inserted after the first character of each control string. A role missing from `turns` is rendered
    as its name wrapped in the `other_name` markers, followed by its text wrapped in the `other_text` markers.
    `transitions` defines a state machine whose state is the previous role.
    """

    controls: tuple[str, ...]
    turns: Mapping[str, TurnFormat]
    other_name: TurnFormat
    other_text: TurnFormat
    opening: str = ""
    escape: str = "\\"
    transitions: Mapping[State, frozenset[State]] = field(
        default_factory=lambda: ALTERNATING_ROLES
    )

    def __post_init__(self) -> None:
        formats = [*self.turns.values(), self.other_name, self.other_text]
        prefixes = [fmt.prefix for fmt in formats] + [self.opening] * bool(self.opening)
        if not all(
            marker.startswith(self.controls)
            for marker in [*prefixes, *(fmt.suffix for fmt in formats)]
        ):
            raise ValueError("every marker must start with a control string")
        if any(
            sum(other.startswith(prefix) for other in prefixes) > 1
            for prefix in prefixes
        ):
            raise ValueError("no opening marker may start another")
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in self.controls
        ):
            raise ValueError(
                "the escape must be one character, and control strings longer and free of it"
            )
        suffixes = [
            control[i:] for control in self.controls for i in range(1, len(control))
        ]
        if any(
            control.startswith(suffix) or suffix.startswith(control)
            for control in self.controls
            for suffix in suffixes
        ):
            raise ValueError("control strings must not overlap")

    def allows(self, state: State, next_state: State) -> bool:
        """Return whether the transition from `state` (a role or `START`) to `next_state` (a role or `END`) is valid."""
        return next_state in self.transitions.get(state, ())

    def escaped(self, text: str) -> str:
        text = text.replace(self.escape, 2 * self.escape)
        for control in self.controls:
            text = text.replace(control, control[0] + self.escape + control[1:])
        return text

    def unescaped(self, text: str) -> str:
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def segments(self, role: str, text: str) -> Iterator[Segment]:
        """Yield the formatted segments of one turn."""
        role_fmt = self.turns.get(role)
        for fmt, content in (
            [(role_fmt, text)]
            if role_fmt
            else [(self.other_name, role), (self.other_text, text)]
        ):
            yield Segment(fmt.prefix, False)
            yield Segment(self.escaped(content), fmt.loss)
            yield Segment(fmt.suffix, fmt.suffix_loss)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into a (role, text) pair per turn."""
        position = len(self.opening) if formatted.startswith(self.opening) else 0

        def read(fmt: TurnFormat) -> str:
            nonlocal position
            if not formatted.startswith(fmt.prefix, position):
                raise ValueError(f"no turn starts at character {position}")
            start = position + len(fmt.prefix)
            stop = formatted.index(fmt.suffix, start)
            position = stop + len(fmt.suffix)
            return self.unescaped(formatted[start:stop])

        while position < len(formatted):
            matching_roles = (
                role
                for role, fmt in self.turns.items()
                if formatted.startswith(fmt.prefix, position)
            )
            role = next(matching_roles, None)
            yield (
                (read(self.other_name), read(self.other_text))
                if role is None
                else (role, read(self.turns[role]))
            )


INSTRUCT = ChatTemplate(
    controls=tuple(
        "<s> </s> [SYS] [/SYS] [INST] [/INST] [REPLY] [ROLE] [/ROLE] [TEXT] [/TEXT]".split()
    ),
    opening="<s>",
    turns={
        "system": TurnFormat("[SYS]", "[/SYS]\n"),
        "user": TurnFormat("[INST]", "[/INST]\n"),
        "assistant": TurnFormat("[REPLY]", "</s>\n", loss=True),
    },
    other_name=TurnFormat("[ROLE]", "[/ROLE]"),
    other_text=TurnFormat("[TEXT]", "[/TEXT]\n"),
)

# The assistant's end-of-turn marker is included in the loss so that the model learns when to stop.
CHATML = ChatTemplate(
    controls=("<|im_start|>", "<|im_end|>"),
    turns={
        "system": TurnFormat("<|im_start|>system\n", "<|im_end|>\n"),
        "user": TurnFormat("<|im_start|>user\n", "<|im_end|>\n"),
        "assistant": TurnFormat(
            "<|im_start|>assistant\n", "<|im_end|>\n", loss=True, suffix_loss=True
        ),
    },
    other_name=TurnFormat("<|im_start|>role\n", "<|im_end|>"),
    other_text=TurnFormat("<|im_start|>text\n", "<|im_end|>\n"),
)
