"""Deduplicate runs of lines across a corpus by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash of every window as a fingerprint. Here, a
window is the shortest run starting at a given line that meets the length threshold. Identical runs contain identical
windows, so all copies select the same line and no duplicate is missed. A line below the threshold may still be a
header or footer. That can only be detected from its document frequency, so short lines are selected as well.

Positions that share a fingerprint are then extended to the left and right. To avoid pairwise comparison, each
extension is hashed and compared only with its earliest occurrence. A footer in a third of all documents
therefore costs one partial aggregation and one join whose skewed partitions Spark can split.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import column
from vaultweave.llm.documents import (
    DEFAULT_FIELDS,
    DocumentFields,
    materialize_and_release_shuffles,
    settled,
    get_unused_column_name,
)
from vaultweave.operators.skew import skew_safe_join


@dataclass(frozen=True)
class RunRule:
    """Deduplication thresholds. A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters.

    If ``min_documents`` is set, any line found in at least that many documents also qualifies, regardless of length.
    """

    min_lines: int = 2
    min_chars: int = 20
    min_documents: int | None = None

    def __post_init__(self) -> None:
        if self.min_lines < 1:
            raise ValueError("a run has at least one line")

    @property
    def longest_extension(self) -> int:
        """Maximum lines in an extended match. Longer duplicates are covered by overlapping fingerprint extensions."""
        return max(self.min_lines, 2)

    def counts(self, run: Column) -> Column:
        """Return whether an array of lines meets the line or character threshold."""
        total_chars = F.aggregate(run["chars"], F.lit(0), lambda acc, x: acc + x)
        return (F.size(run) >= self.min_lines) | (total_chars >= self.min_chars)


# Two or three documents may share a short line by chance. A line found in four or more is treated as boilerplate.
BOILERPLATE_RULE = RunRule(min_documents=4)


def remove_repeated_runs(
    docs: DataFrame,
    rule: RunRule = BOILERPLATE_RULE,
    fields: DocumentFields = DEFAULT_FIELDS,
    removed_col: str = "removed_lines",
) -> DataFrame:
    """Remove every qualifying run that also starts earlier in the same document or in one with a smaller id.

    Returns all rows and columns of ``docs``, with the text deduplicated and the zero-based removed line numbers in
    ``removed_col``, which overwrites any column of that name. The first occurrence of a line is always kept.

    Lines are trimmed before comparison. Blank lines neither match nor break a run, and are removed with a run
    that surrounds them. Null and empty texts are unchanged. Null ids sort first, and texts that share an id
    are ordered by hash. Rows with the same id and text are treated as one document and get the same result.
    Texts are searched in full regardless of length, and empty input returns no rows.
    """
    duplicates = _find_repeated_lines(fields.texts(docs), rule)
    deduplicated_text = _remove_lines(fields.text_of(docs), duplicates["numbers"])
    line_numbers = F.coalesce(duplicates["numbers"], F.array().cast("array<int>"))
    return fields.annotate(
        docs, duplicates, {fields.text: deduplicated_text, removed_col: line_numbers}
    )


def drop_repeated_runs(
    docs: DataFrame,
    rule: RunRule = BOILERPLATE_RULE,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Apply :func:`remove_repeated_runs`, keeping only the input columns and dropping the documents it empties."""
    removed_col = get_unused_column_name(docs)
    deduplicated = remove_repeated_runs(docs, rule, fields, removed_col)
    return deduplicated.where(
        (F.size(removed_col) == 0) | column(fields.text).rlike(r"\S")
    ).drop(removed_col)


def _find_repeated_lines(texts: DataFrame, rule: RunRule) -> DataFrame:
    with settled(_select_fingerprints(texts, rule)) as fingerprints:
        duplicate_keys = (
            fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
        )
        with settled(
            _build_candidate_runs(
                skew_safe_join(fingerprints, duplicate_keys, "fingerprint", "inner"),
                rule,
            )
        ) as runs:
            return materialize_and_release_shuffles(
                _collect_duplicate_line_numbers(runs, rule)
            )


def _select_fingerprints(texts: DataFrame, rule: RunRule) -> DataFrame:
    """Return one row per selected line: its hash (``fingerprint``), context lines (``around``) and ``offset`` in them."""
    lines = F.col("lines")
    context_radius = rule.longest_extension - 1

    def find_min_hash_position(_: Column, start: Column) -> Column:
        runs = F.array(
            *(
                F.slice(lines, start + 1, length)
                for length in range(1, rule.min_lines + 1)
            )
        )
        window_hashes = F.get(F.filter(runs, rule.counts), 0)["hash"]
        return _evaluate_once(
            window_hashes,
            lambda hashes: start
            + F.array_position(hashes, F.array_min(hashes)).cast("int")
            - 1,
        )

    def build_fingerprint_struct(position: Column) -> Column:
        offset = F.least(position, F.lit(context_radius))
        context = F.slice(lines, position - offset + 1, offset + context_radius + 1)
        return F.struct(
            lines[position]["hash"].alias("fingerprint"),
            context.alias("around"),
            offset.alias("offset"),
        )

    def get_position_if_short(line: Column, position: Column) -> Column:
        return F.when(~rule.counts(F.array(line)), position)

    positions = F.transform(lines, find_min_hash_position)
    if rule.min_documents is not None:
        positions = F.concat(positions, F.transform(lines, get_position_if_short))
    selected_positions = F.array_distinct(F.array_compact(positions))
    hashed_docs = texts.select("document", _hash_lines(F.col("text")).alias("lines"))
    return hashed_docs.select(
        "document", F.inline(F.transform(selected_positions, build_fingerprint_struct))
    )


def _hash_lines(text: Column) -> Column:
    """Return an array with the ``number``, ``hash`` and ``chars`` of each non-blank line."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        )

    trimmed_lines = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return F.filter(
        F.transform(trimmed_lines, build_line_struct), lambda line: line["chars"] > 0
    )


def _build_candidate_runs(fingerprints: DataFrame, rule: RunRule) -> DataFrame:
    """Extend each fingerprint into all candidate runs, each with a ``run`` hash and ``first`` and ``last`` line numbers.

    A ``short`` run is a single line that qualifies only if it appears in enough documents.
    """
    offset = F.col("offset")
    extensions = [
        F.when(
            offset >= lines_before, F.slice("around", offset - lines_before + 1, length)
        )
        for length in range(1, rule.longest_extension + 1)
        for lines_before in range(length)
    ]

    def build_run_struct(run: Column) -> Column:
        first_line = run[0]["number"]
        last_line = F.element_at(run, -1)["number"]
        run_hash = F.xxhash64(run["hash"], run["chars"])
        is_short = ~rule.counts(run)
        return F.struct(
            run_hash.alias("run"),
            first_line.alias("first"),
            last_line.alias("last"),
            is_short.alias("short"),
        )

    def is_candidate(run: Column) -> Column:
        return (
            rule.counts(run)
            if rule.min_documents is None
            else (F.size(run) == 1) | rule.counts(run)
        )

    candidates = F.filter(F.array_compact(F.array(*extensions)), is_candidate)
    return fingerprints.select(
        "document",
        F.inline(F.array_distinct(F.transform(candidates, build_run_struct))),
    )


def _collect_duplicate_line_numbers(runs: DataFrame, rule: RunRule) -> DataFrame:
    """Return, per ``document``, the line ``numbers`` of all qualifying runs that have an earlier occurrence."""
    position = F.struct("document", "first")
    is_repeated = F.count_if(~F.col("short")) > 1
    if rule.min_documents is not None:
        is_repeated |= (
            F.count_distinct(F.when(F.col("short"), F.col("document")))
            >= rule.min_documents
        )
    run_stats = runs.groupBy("run").agg(
        F.min(position).alias("earliest"), is_repeated.alias("repeated")
    )
    repeated_runs = skew_safe_join(
        runs, run_stats.where("repeated").drop("repeated"), "run", "inner"
    )
    duplicates = repeated_runs.where(position > F.col("earliest"))
    duplicate_lines = duplicates.select(
        "document", F.explode(F.sequence("first", "last")).alias("number")
    )
    return duplicate_lines.groupBy("document").agg(
        F.sort_array(F.collect_set("number")).alias("numbers")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        _evaluate_once(F.split(text, "\n"), join_remaining_lines)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced inside a higher-order function."""
    return F.transform(F.array(value), func)[0]
