"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each valid value is ranked among all values of its format, and a keyed Feistel permutation maps it to another rank.
The mapping is one-to-one and deterministic across documents and runs, and needs no lookup table or shuffle. Anyone
with the key can reverse it: this is pseudonymisation, not anonymisation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame

from vaultweave.columns import column
from vaultweave.llm.blocks import make_blockwise_udf
from vaultweave.llm.feistel import FeistelPermutation
from vaultweave.llm.personal_formats import PII_FORMATS, Field, PiiFormat

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "pseudonym": pa.string(),
    }
)
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
_RESULT_DDL = "text string, spans array<struct<kind string, start int, end int, pseudonym string>>"

# Every PII format contains one of these characters. Most texts contain none and can be skipped.
_PREFILTER_PATTERN = "[0-9@]"


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    text: str = "text",
) -> DataFrame:
    """Replace PII in the text of ``docs`` with pseudonyms, adding or replacing the ``spans`` column.

    Each span holds the ``kind`` of value, its ``start`` and ``end`` in code points, and the ``pseudonym``. Pseudonyms
    are valid, have the same length as the original, and never equal it. Values that fail validation, such as a wrong
    check digit or February 30, are left unchanged. Null and empty texts are also unchanged and have no spans. Each
    row, including duplicates, is scanned independently and in full. Empty input produces empty output.
    """
    return _apply_rewriter(docs, _PiiRewriter(key, formats, 1), text)


def depseudonymize(
    docs: DataFrame,
    key: bytes,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    text: str = "text",
) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key. The resulting spans hold the original values.

    Detection runs again, so a value is missed if its pseudonym and a preceding number happen to form another match.
    """
    return _apply_rewriter(docs, _PiiRewriter(key, formats, -1), text)


def _apply_rewriter(docs: DataFrame, rewriter: _PiiRewriter, text: str) -> DataFrame:
    result = make_blockwise_udf(lambda: rewriter, _RESULT_DDL)(
        column(text).cast("string")
    )
    return docs.withColumns({text: result["text"], "spans": result["spans"]})


class _PiiRewriter:
    """Shifts each valid PII value in a block of texts by ``steps`` along its format's keyed permutation cycle."""

    def __init__(self, key: bytes, formats: Sequence[PiiFormat], steps: int) -> None:
        if not key or not formats:
            raise ValueError("pseudonyms need a key and at least one format")
        self._key = key
        self._formats = tuple(formats)
        self._steps = steps
        alternatives = "|".join(f"({pii_format.pattern})" for pii_format in formats)
        # Require a word boundary on both sides, except for the T between a date and its time.
        self._pattern = re.compile(
            rf"(?<!\w)(?:{alternatives})(?:(?!\w)|(?=T\d\d:))", re.ASCII
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._rewrite_text, texts.to_pylist()), _RESULT_TYPE, size=len(texts)
        )

    def _rewrite_text(self, text: str | None) -> tuple[str | None, list[tuple]]:
        if not text or not re.search(_PREFILTER_PATTERN, text):
            return text, []
        spans = list(self._spans(text))
        segments, prev_end = [], 0
        for _, start, end, pseudonym in spans:
            segments += [text[prev_end:start], pseudonym]
            prev_end = end
        return "".join(segments) + text[prev_end:], spans

    def _spans(self, text: str) -> Iterator[tuple[str, int, int, str]]:
        """Yield the spans of valid values from left to right. Scanning resumes one character into an invalid match."""
        position = 0
        while match := self._pattern.search(text, position):
            pii_format = self._formats[match.lastindex - 1]
            pseudonym = pii_format.rewrite(
                match[0], partial(self._permute, pii_format.kind)
            )
            position = match.start() + (1 if pseudonym is None else len(pseudonym))
            if pseudonym is not None:
                yield pii_format.kind, match.start(), position, pseudonym

    def _permute(self, kind: str, fields: list[Field]) -> list:
        rank = 0
        for value, choices in fields:
            rank = rank * len(choices) + choices.index(value)
        rank = FeistelPermutation(
            self._key, kind, prod(len(choices) for _, choices in fields)
        ).step(rank, self._steps)
        values = []
        for _, choices in reversed(fields):
            rank, index = divmod(rank, len(choices))
            values.append(choices[index])
        return values[::-1]
