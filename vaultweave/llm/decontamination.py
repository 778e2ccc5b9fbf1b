"""Detect benchmark contamination with spaced seeds, tolerating word substitutions. Uses only built-in functions.

A seed hashes the words at a mask's 1 positions, so words at its 0 positions may differ. The masks form a lossless
family (Kucherov, Noé and Roytberg, 2005): wherever the allowed substitutions fall in a window, at least one mask
avoids them all. Corpus seeds are joined to benchmark seeds, and each hit is verified word by word. Items shorter
than the window use a lower-weight mask, which is applied to the corpus only if such an item exists.

The search scans the corpus once and never shuffles full texts. A bounded-size filter discards nearly all seeds
during the scan, and the remaining seeds carry only a few context words into the join.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.documents import (
    DEFAULT_FIELDS,
    DocumentFields,
    materialize_and_release_shuffles,
)
from vaultweave.llm.sieve import sieve

log = logging.getLogger(__name__)

BENCHMARK_FIELDS = DocumentFields(id="item_id")

# A word is a run of letters, marks and digits. Case, punctuation and whitespace are ignored.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Short items with at least this many words allow one substitution. The mask can avoid it at any position.
_MIN_FUZZY_MATCH_WORDS = 7
_LOW_WEIGHT_MASK = "11011"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced seed matching.

    An overlap is ``window`` aligned words with at most ``substitutions`` mismatches. ``masks`` must detect every
    overlap. A shorter item is matched as a single window of its own width, or skipped if it is below ``min_words``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110100111")
    min_words: int = 3

    def __post_init__(self) -> None:
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(self._fits_between(mask, mismatches) for mask in self.masks):
                raise ValueError(
                    f"the masks miss an overlap whose words {mismatches} are changed"
                )

    @property
    def widths(self) -> range:
        """All possible window widths."""
        return range(1, self.window + 1)

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of its window, in words."""
        return max(
            width - len(mask) for width in self.widths for mask in self.masks_for(width)
        )

    def allowed(self, width: int) -> int:
        """Return the number of substitutions allowed in a window of this width."""
        return (
            self.substitutions
            if width == self.window
            else min(self.substitutions, int(width >= _MIN_FUZZY_MATCH_WORDS))
        )

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return the masks needed to detect every overlap of this width."""
        if width == self.window:
            return self.masks
        return (
            (
                _LOW_WEIGHT_MASK
                if self.allowed(width)
                else "1" * min(width, _MIN_FUZZY_MATCH_WORDS)
            ),
        )

    def _fits_between(self, mask: str, mismatches: tuple[int, ...]) -> bool:
        starts = range(self.window - len(mask) + 1)
        return any(
            all(start + offset not in mismatches for offset in _get_mask_offsets(mask))
            for start in starts
        )


def find_overlapping_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    fields: DocumentFields = DEFAULT_FIELDS,
    item_fields: DocumentFields = BENCHMARK_FIELDS,
) -> DataFrame:
    """Return the verified overlaps between documents and benchmark items.

    Each row has the ``document`` key, ``item_id``, ``first_word``, ``last_word`` and ``substitutions``. Word
    positions are zero-based within the document. A window appears once per matching seed.
    """
    item_words = _tokenize_words(item_fields.texts(benchmark).distinct()).where(
        F.size("words") > 0
    )
    items = item_words.withColumn(
        "width", F.least(F.size("words"), F.lit(seeds.window))
    )
    masks = _select_masks(items, seeds)
    item_seeds = materialize_and_release_shuffles(
        _generate_seeds(
            items, {mask: F.col("width").isin(widths) for mask, widths in masks.items()}
        ).select(
            "seed",
            F.col("document.id").alias("item_id"),
            _get_context_words(seeds).alias("item_context"),
            "width",
        )
    )
    doc_seeds = _generate_seeds(
        _tokenize_words(fields.texts(docs)), dict.fromkeys(masks, F.lit(True))
    )
    candidates = sieve(doc_seeds, F.col("seed"), item_seeds.select("seed"))
    hits = candidates.select(
        "document", "position", "seed", _get_context_words(seeds).alias("context")
    ).join(item_seeds, "seed")
    compared_hits = hits.withColumn(
        "differs",
        F.zip_with("context", "item_context", lambda left, right: left != right),
    )
    return compared_hits.select("document", "item_id", F.inline(_verify_windows(seeds)))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    fields: DocumentFields = DEFAULT_FIELDS,
    item_fields: DocumentFields = BENCHMARK_FIELDS,
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps`` to every row of ``docs``, replacing existing columns with those names.

    ``overlaps`` has one entry per matched benchmark item: its ``item_id``, the ``first_word`` and ``last_word``
    of the overlap in the document, and the minimum ``substitutions`` across its windows.

    An item shorter than the window must match in full, with at most one substitution if it has seven or more words
    and none otherwise. Items below ``seeds.min_words`` are too short to indicate contamination, so they are skipped
    and their count is logged as a warning. Null and empty texts on either side never match. Ids may be null or
    duplicated: each row is checked using its own untruncated text, and duplicate items count once. An empty
    benchmark flags nothing, and empty input produces no rows.
    """
    windows = find_overlapping_windows(docs, benchmark, seeds, fields, item_fields)
    item_overlaps = windows.groupBy("document", "item_id").agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.min("substitutions").alias("substitutions"),
    )
    entry = F.struct("item_id", "first_word", "last_word", "substitutions")
    doc_overlaps = materialize_and_release_shuffles(
        item_overlaps.groupBy("document").agg(
            F.sort_array(F.collect_list(entry)).alias("overlaps")
        )
    )
    overlaps = doc_overlaps["overlaps"]
    empty_array = F.array().cast(doc_overlaps.schema["overlaps"].dataType)
    columns = {
        "contaminated": overlaps.isNotNull(),
        "overlaps": F.coalesce(overlaps, empty_array),
    }
    return fields.annotate(docs, doc_overlaps, columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    fields: DocumentFields = DEFAULT_FIELDS,
    item_fields: DocumentFields = BENCHMARK_FIELDS,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`flag_contamination` would flag, leaving the rest unchanged."""
    windows = find_overlapping_windows(docs, benchmark, seeds, fields, item_fields)
    return fields.without(
        docs, materialize_and_release_shuffles(windows.select("document").distinct())
    )


def _tokenize_words(texts: DataFrame) -> DataFrame:
    return texts.select(
        "document",
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias("words"),
    )


def _select_masks(items: DataFrame, seeds: SpacedSeeds) -> dict[str, list[int]]:
    """Map each required mask to the item widths it applies to, and warn if any items are too short."""
    counts = dict(items.groupBy("width").count().collect())
    search_widths = sorted(
        {seeds.window, *(width for width in counts if width >= seeds.min_words)}
    )
    if n_skipped := sum(
        count for width, count in counts.items() if width not in search_widths
    ):
        log.warning(
            "%d benchmark items have fewer than %d words and are not searched for",
            n_skipped,
            seeds.min_words,
        )
    widths_by_mask: dict[str, list[int]] = {}
    for width in search_widths:
        for mask in seeds.masks_for(width):
            widths_by_mask.setdefault(mask, []).append(width)
    return widths_by_mask


def _generate_seeds(texts: DataFrame, mask_conditions: dict[str, Column]) -> DataFrame:
    """Generate a ``seed`` per mask and ``position`` in ``words``, where the mask fits and its condition holds."""

    def hash_seed(mask_index: int, mask: str) -> Column:
        in_bounds = F.col("position") + len(mask) <= F.size("words")
        return F.when(
            mask_conditions[mask] & in_bounds,
            F.xxhash64(F.lit(mask_index), *map(_word_at, _get_mask_offsets(mask))),
        )

    positions_df = texts.select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("position")
    )
    seeds_df = positions_df.select(
        "*",
        F.explode(
            F.array(*(hash_seed(*entry) for entry in enumerate(mask_conditions)))
        ).alias("seed"),
    )
    return seeds_df.where(F.col("seed").isNotNull())


def _get_context_words(seeds: SpacedSeeds) -> Column:
    """Return the words of all windows that could contain the seed at ``position``, null-padded outside the text."""
    return F.array(*map(_word_at, range(-seeds.reach, seeds.window)))


def _verify_windows(seeds: SpacedSeeds) -> Column:
    """Return the windows around a hit that lie inside both texts and are within the substitution limit."""
    width = F.col("width")
    max_substitutions = F.element_at(
        F.lit(list(map(seeds.allowed, seeds.widths))), width
    )

    def build_window(start: Column) -> Column:
        first = F.col("position") - seeds.reach + start
        substitutions = F.aggregate(
            F.slice("differs", start + 1, width),
            F.lit(0),
            lambda acc, x: acc + x.cast("int"),
        )
        return F.struct(
            first.alias("first_word"),
            (first + width - 1).alias("last_word"),
            substitutions.alias("substitutions"),
        )

    windows = F.transform(F.sequence(F.lit(0), F.lit(seeds.reach)), build_window)
    return F.filter(
        windows, lambda window: window["substitutions"] <= max_substitutions
    )


def _word_at(offset: int) -> Column:
    return F.get("words", F.col("position") + offset)
