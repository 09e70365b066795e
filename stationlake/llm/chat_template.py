"""A reversible chat template that escapes control strings so message text cannot inject turns."""

from __future__ import annotations

import re
from collections.abc import Sequence

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"

# Special tokens used by this template and other common ones.
CONTROL_STRINGS = (
    START,
    MESSAGE,
    END,
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)

# Matches the first character of a control string, allowing any number of backslashes after it.
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(text[0])}(?=\\*{re.escape(text[1:])})" for text in CONTROL_STRINGS
)
_ESCAPE_RE = re.compile(_CONTROL_START_PATTERN)
_UNESCAPE_RE = re.compile(rf"({_CONTROL_START_PATTERN})\\")
_TURN_RE = re.compile(
    f"{re.escape(START)}(.*?){re.escape(MESSAGE)}(.*?){re.escape(END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    r"""Escape each control string with a backslash after its first character, as in ``<\/s>``.

    Already escaped ones get another backslash, which makes this reversible. Other text is unchanged.
    """
    return _ESCAPE_RE.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPE_RE.sub(r"\1", text)


def marked_turns(messages: Sequence[tuple[str, str]]) -> str:
    """Render ``(role, text)`` pairs as escaped, delimited turns."""
    return "".join(
        [
            f"{START}{escape(role)}{MESSAGE}{escape(text)}{END}\n"
            for role, text in messages
        ]
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse the output of :func:`marked_turns` back into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text)) for role, text in _TURN_RE.findall(formatted)
    ]
