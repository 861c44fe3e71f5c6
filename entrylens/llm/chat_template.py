"""A chat template whose output can be parsed back losslessly for any message content.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][ANS]Hi</s>[ROLE]tool[MSG]42[/MSG]

Control tokens in message text are escaped with a backslash after their first character, as in ``<\\/s>``, so that
tokenizers do not treat them as special. Already escaped tokens get one more backslash, which keeps escaping reversible.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

START = "<s>"
# Opening and closing markers for the standard roles. Any other role is rendered by name.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}

_ANGLED = r"/?s>"
_SQUARE = r"(?:/?SYS|/?INST|ANS|ROLE|/?MSG)\]"
_CONTROL_TOKEN_PATTERN = re.compile(rf"(<{_ANGLED}|\[{_SQUARE})")
_ESCAPE_PATTERN = re.compile(rf"<(?=\\*{_ANGLED})|\[(?=\\*{_SQUARE})")
_UNESCAPE_PATTERN = re.compile(rf"<\\(?=\\*{_ANGLED})|\[\\(?=\\*{_SQUARE})")


def escape(text: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: match[0] + "\\", text)
        if "<" in text or "[" in text
        else text
    )


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(lambda match: match[0][0], text)


def render(messages: Sequence[Mapping[str, str]]) -> str:
    """Render messages, each with a ``role`` and ``content``, as a single string."""
    parts = [START]
    for message in messages:
        opening, closing = _ROLE_MARKERS.get(message["role"]) or (
            f"[ROLE]{escape(message['role'])}[MSG]",
            "[/MSG]",
        )
        parts += [opening, escape(message["content"]), closing]
    return "".join(parts)


def parse(rendered: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in the rendered text."""
    roles_by_marker = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}
    parts = _CONTROL_TOKEN_PATTERN.split(rendered)
    for text_before, control_token, text_after in zip(
        parts[::2], parts[1::2], parts[2::2]
    ):
        if control_token in roles_by_marker or control_token == "[MSG]":
            yield roles_by_marker.get(control_token, unescape(text_before)), unescape(
                text_after
            )
