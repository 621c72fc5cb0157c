r"""Chat template for rendering conversations as text and parsing them back.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST]Hello.</s>[ROLE]tool[/ROLE]42</s>

Assistant turns have no opening marker and end in ``</s>``. A literal marker in a text or role is
escaped with a backslash after the bracket: ``<\/s>``, ``[\INST]``. A marker that already has
backslashes there gets one more, so escaping is always reversible.
"""

import re
from collections.abc import Iterable, Iterator

START = "<s>"
ASSISTANT = "assistant"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", "</s>"),
}

_REST_OF_MARKER = r"(?=\\*/?(?:s>|(?:SYS|INST|ROLE)\]))"
_TO_ESCAPE = re.compile(r"([<\[])" + _REST_OF_MARKER)
_ESCAPED = re.compile(r"([<\[])\\" + _REST_OF_MARKER)
_TURN = re.compile(
    r"\[SYS\](?P<system>.*?)\[/SYS\]"
    r"|\[INST\](?P<user>.*?)\[/INST\]"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)</s>"
    r"|(?P<assistant>.*?)</s>",
    re.DOTALL,
)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(
    turns: Iterable[tuple[str, str]], is_continued: bool = False
) -> tuple[str, list[tuple[int, int]]]:
    """Render (role, text) turns, returning the text and the assistant's code point spans."""
    prefix = "" if is_continued else START
    parts, spans, offset = [prefix], [], len(prefix)
    for role, text in turns:
        opening, closing = MARKERS.get(role) or (f"[ROLE]{escape(role)}[/ROLE]", "</s>")
        parts.append(opening + escape(text) + closing)
        if role == ASSISTANT:
            spans.append(
                (offset + len(opening), offset + len(parts[-1]) - len(closing))
            )
        offset += len(parts[-1])
    return "".join(parts), spans


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse the text produced by ``render`` back into (role, text) turns."""
    for turn in _TURN.finditer(formatted.removeprefix(START)):
        role = unescape(turn["role"]) if turn.lastgroup == "other" else turn.lastgroup
        yield role, unescape(turn[turn.lastgroup])
