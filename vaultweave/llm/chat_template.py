"""Chat template formatting and parsing, with escaping for markers that appear in message text."""

from __future__ import annotations

import re

ASSISTANT = "assistant"

# Template markers: the start of a conversation, and the opening and closing turn delimiters for each role.
# Turns with any other role are formatted as [ROLE]name[TEXT]text[/TEXT].
BEGIN = "<s>"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
OTHER_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
MARKERS = (
    BEGIN,
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    *OTHER_MARKERS,
)

_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_MARKER_SUFFIX_REGEX = "|".join(re.escape(marker[1:]) for marker in MARKERS)
_ESCAPE_PATTERN = re.compile(rf"([<\[])(?=\\*(?:{_MARKER_SUFFIX_REGEX}))")
_UNESCAPE_PATTERN = re.compile(rf"([<\[])\\(?=\\*(?:{_MARKER_SUFFIX_REGEX}))")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in TURN_MARKERS.items()}


def escape(text: str) -> str:
    """Insert a backslash after each marker's opening bracket, even if already escaped. Other text is unchanged."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def format_turn_segments(role: str, text: str) -> list[str]:
    """Return a turn's markers and escaped segments in order, always ending with its text and closing marker."""
    if role in TURN_MARKERS:
        opening, closing = TURN_MARKERS[role]
        return [opening, escape(text), closing]
    role_marker, opening, closing = OTHER_MARKERS
    return [role_marker, escape(role), opening, escape(text), closing]


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    parts = _MARKER_PATTERN.split(formatted)
    role_marker, opening, _ = OTHER_MARKERS
    turns, custom_role = [], ""
    for marker, text in zip(parts[1::2], map(unescape, parts[2::2]), strict=True):
        if marker == role_marker:
            custom_role = text
        elif marker == opening or marker in _ROLE_BY_MARKER:
            turns.append((_ROLE_BY_MARKER.get(marker, custom_role), text))
    return turns
