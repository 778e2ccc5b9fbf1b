"""URL filtering with allow and block glob rules, all matched at once by a bit-parallel automaton.

Each character of each glob is one bit of a state vector that spans as many 64-bit words as needed. Each input byte
shifts the state by one and masks it (Shift-And; Baeza-Yates and Gonnet, 1992). A star is a self-loop, which lets a
bit stay set. Each task advances the states of a whole block of URLs together, with no backtracking.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import column
from vaultweave.llm.blocks import (
    make_blockwise_udf,
    lengths_to_offsets,
    make_struct_array,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_GLOB_TOKEN = re.compile(r"\\.|\*+|.", re.DOTALL)

# Byte classes: all bytes, bytes within a host or path segment, and UTF-8 continuation bytes.
_BYTE_VALUES = np.arange(256)
_IS_SEGMENT_BYTE = _BYTE_VALUES != ord("/")
_IS_UTF8_CONTINUATION = _BYTE_VALUES >> 6 == 0b10

# Approximate limit on the number of 64-bit state words a task holds at a time.
_STATE_WORDS = 1 << 17


@dataclass(frozen=True)
class UrlRule:
    """A rule fits if one of its ``globs`` matches a URL's whole host and path, as in ``www.example.com/a/b``.

    ``?`` is one character and ``*`` any run of them, both without a slash. ``**`` is any run at all, and a backslash
    makes the next character literal. Of the rules that fit, the longest ``name`` wins, and then the first.
    """

    verdict: str
    name: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the verdict of {self.name} is neither {ALLOW} nor {BLOCK}"
            )

    @classmethod
    def glob(cls, verdict: str, pattern: str) -> UrlRule:
        """Create a rule from a single glob, using the pattern as its name."""
        return cls(verdict, pattern, (pattern,))

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "") -> UrlRule:
        """Create a rule for paths starting with ``path`` on ``host`` and its subdomains. Both are matched literally."""
        escaped = re.sub(r"[\\*?]", r"\\\g<0>", host.lower() + path)
        suffixes = ["**"] if path else ["", "/**"]
        return cls(
            verdict,
            host + path,
            tuple(
                prefix + escaped + suffix
                for prefix in ("", "*.")
                for suffix in suffixes
            ),
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    default: str = ALLOW,
    url: str = "url",
) -> DataFrame:
    """Classify ``pages`` by URL, adding or replacing the ``host``, ``path``, ``rule`` and ``verdict`` columns.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there to
    a ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Each row, including duplicates, is classified independently, without truncation or a
    shuffle. Empty input produces empty output.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    host = F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)
    path = _extract_url_part(url, 2)

    def make_classifier():
        automaton = GlobAutomaton(
            [glob for rule in sorted_rules for glob in rule.globs]
        )
        names = pa.array(
            [*(rule.name for rule in sorted_rules for _ in rule.globs), None],
            pa.string(),
        )
        verdicts = pa.array(
            [*(rule.verdict for rule in sorted_rules for _ in rule.globs), default]
        )

        def classify_block(urls: pa.Array) -> pa.Array:
            match_indices = automaton.first_matches(urls.cast(pa.binary()).to_pylist())
            return make_struct_array(
                rule=names.take(match_indices), verdict=verdicts.take(match_indices)
            )

        return classify_block

    result = make_blockwise_udf(make_classifier, "rule string, verdict string")(
        F.concat(host, path)
    )
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": result["rule"],
            "verdict": result["verdict"],
        }
    )


def _extract_url_part(url: str, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(column(url), _HOST_AND_PATH_PATTERN, group), F.lit("")
    )


class GlobAutomaton:
    """Packs globs into one bit vector. Each has a start bit, which no shift can enter, and a bit per byte it consumes."""

    def __init__(self, globs: Sequence[str]) -> None:
        num_words = sum(len(glob.encode()) + 1 for glob in globs) // 64 + 1
        self._enters = np.zeros((256, num_words), np.uint64)
        self._stays = np.zeros((256, num_words), np.uint64)
        self._start = np.zeros(num_words, np.uint64)
        self._accepting = np.zeros(num_words, np.uint64)
        self._last_bits = []
        bit = 0
        for glob in globs:
            _set_bit(self._start, ..., bit)
            for token in _GLOB_TOKEN.findall(glob):
                bit = self._add(token, bit)
            _set_bit(self._accepting, ..., bit)
            self._last_bits.append(bit)
            bit += 1

    def first_matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or the number of globs if none does."""
        batch_size = max(1, _STATE_WORDS // len(self._start))
        return np.concatenate(
            [
                self._first_matches(texts[i : i + batch_size])
                for i in range(0, len(texts), batch_size)
            ]
        )

    def _add(self, token: str, bit: int) -> int:
        """Add the transitions for one glob token, starting from ``bit``, and return the new last bit."""
        if token.startswith("*"):
            _set_bit(
                self._stays, _IS_SEGMENT_BYTE if token == "*" else _BYTE_VALUES, bit
            )
        elif token == "?":
            bit += 1
            _set_bit(self._enters, _IS_SEGMENT_BYTE & ~_IS_UTF8_CONTINUATION, bit)
            _set_bit(self._stays, _IS_UTF8_CONTINUATION, bit)
        else:
            for byte in token[-1].encode():
                bit += 1
                _set_bit(self._enters, byte, bit)
        return bit

    def _first_matches(self, texts: Sequence[bytes]) -> np.ndarray:
        accepted = self._final_states(texts) & self._accepting
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_index]
        trailing_zeros = np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(
            bits != 0,
            np.searchsorted(self._last_bits, 64 * word_index + trailing_zeros),
            len(self._last_bits),
        )

    def _final_states(self, texts: Sequence[bytes]) -> np.ndarray:
        lengths = np.array([len(text) for text in texts])
        length_order = np.argsort(lengths)
        text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets(lengths)[length_order]
        states = np.tile(self._start, (len(texts), 1))
        for position, num_finished in enumerate(
            np.searchsorted(lengths[length_order], np.arange(lengths.max()), "right")
        ):
            state = states[num_finished:]
            byte = text_bytes[offsets[num_finished:] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state[:] = (shifted & self._enters[byte]) | (state & self._stays[byte])
        return states[np.argsort(length_order)]


def _set_bit(masks: np.ndarray, rows, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
