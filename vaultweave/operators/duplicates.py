"""Entity resolution: find records that refer to the same party by name, country and contact points.

Blocking avoids an all-pairs comparison, even within a block. A blocking key is a name, a contact point or both,
with or without a country, and each member is compared only with the block's smallest record key. Because every
combination has its own block, two records that agree on a set of fields are both paired with a record that
agrees on all of those fields. The candidate pairs therefore preserve all-pairs connectivity, and their number
stays linear even when a third of the records share one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.functions import normalized
from vaultweave.operators.clusters import build_shared_value_edges
from vaultweave.operators.match_weights import (
    FieldComparison,
    MatchWeights,
    fit_match_weights,
)
from vaultweave.operators.near_names import generate_gap_patterns
from vaultweave.operators.ranking import union_all
from vaultweave.operators.skew import skew_safe_join
from vaultweave.scratch import materialize

# The compared fields, the columns holding a pair's agreement level for each, and the possible levels.
MATCH_FIELDS = ("name", "country", "contact")
LEVEL_COLUMNS = tuple(f"{field}_level" for field in MATCH_FIELDS)
NONE, NEAR_NAME, SAME_NAME = 0, 1, 2
SAME_CONTACT = 1
SAME_COUNTRY = 1

# Prior probability of each agreement level among true duplicates (m-probabilities).
_NAME_PRIOR = (0.1, 0.4, 0.5)
_COUNTRY_PRIOR = (0.2, 0.8)
_CONTACT_PRIOR = (0.5, 0.5)


def score_candidate_pairs(
    records: DataFrame, contacts: DataFrame, *, key: str
) -> tuple[DataFrame, MatchWeights]:
    """Fit match weights and score the pairs that share a contact point or have identical or similar names.

    ``records`` has ``key``, ``name`` and ``country``; ``contacts`` has ``key`` and a normalized ``contact`` value.
    Each pair has the keys ``low`` and ``high``, three agreement levels, ``match_weight`` and ``confidence``. The
    weight of a name or contact point decreases smoothly with its frequency (term frequency adjustment).
    """
    normalized_records = records.select(
        key, normalized("name"), normalized("country")
    ).toDF("key", "name", "country")
    parties = materialize(normalized_records.distinct())
    shared_values = materialize(
        _find_shared_values(
            parties, contacts.select(key, "contact").toDF("key", "contact").distinct()
        )
    )
    pairs = materialize(
        _compare_candidate_pairs(
            parties, shared_values.withColumn("frequency", _frequency(parties.count()))
        )
    )
    weights = _estimate_match_weights(parties, shared_values, pairs)
    return (
        pairs.withColumns(
            {"match_weight": weights.weight(), "confidence": weights.confidence()}
        ),
        weights,
    )


def _find_shared_values(parties: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return one row per record and hashed value shared with other records, with its ``field`` and ``level``."""

    def select_match_values(
        df: DataFrame, field: str, level: int, value: Column, distinct_by: str
    ) -> DataFrame:
        projected = df.select(
            "key", F.lit(field), F.lit(level), value, F.xxhash64(distinct_by)
        )
        return projected.toDF("key", "field", "level", "value", "holder")

    named_parties = parties.where(F.isnotnull("name"))
    patterns = named_parties.join(
        generate_gap_patterns(named_parties.select("name").distinct()), "name"
    )
    match_values = union_all(
        [
            select_match_values(
                named_parties, "name", SAME_NAME, F.xxhash64("name"), distinct_by="key"
            ),
            # A pattern counts as shared only between different names; exact matches have their own level.
            select_match_values(
                patterns, "name", NEAR_NAME, F.col("pattern"), distinct_by="name"
            ),
            select_match_values(
                contacts,
                "contact",
                SAME_CONTACT,
                F.xxhash64("contact"),
                distinct_by="key",
            ),
        ]
    )
    join_keys = ["field", "level", "value"]
    is_shared = F.min("holder") < F.max("holder")
    value_counts = (
        match_values.groupBy(*join_keys)
        .agg(F.when(is_shared, F.count("*")).alias("holders"))
        .dropna()
    )
    return skew_safe_join(match_values, value_counts, join_keys, "inner").drop("holder")


def _frequency(record_count: int) -> Column:
    """Return the fraction of all record pairs that also share a pair's value, based on its ``holders`` count."""
    value_count = F.col("holders").cast("double")
    return (value_count * (value_count - 1) - 2) / float(
        max(record_count * (record_count - 1), 1)
    )


def _compare_candidate_pairs(parties: DataFrame, shared_values: DataFrame) -> DataFrame:
    """Pair each block member with the block's smallest key, keeping the best agreement per field across blocks."""
    agreement = F.struct("level", (-F.col("frequency")).alias("rarity"))
    by_name, by_contact = (
        shared_values.where(F.col("field") == field)
        .select("key", agreement, "value")
        .toDF("key", f"by_{field}", field)
        for field in ("name", "contact")
    )
    members = by_name.join(by_contact, "key")
    for single_field_members in (by_name, by_contact):
        members = members.unionByName(single_field_members, allowMissingColumns=True)
    country_or_wildcard = F.explode(F.array_distinct(F.array("country", F.lit(None))))
    blocks = skew_safe_join(
        members, parties.select("key", "country"), "key", "inner"
    ).withColumn("country", country_or_wildcard)
    best_agreements = (
        build_shared_value_edges(blocks, key="key", value=["by_name", *MATCH_FIELDS])
        .groupBy("low", "high")
        .agg(
            F.max("by_name").alias("name"),
            F.max("by_contact").alias("contact"),
            F.count("country").alias("country"),
        )
    )
    levels = [
        F.col("name.level"),
        F.when(F.col("country") > 0, SAME_COUNTRY),
        F.col("contact.level"),
    ]
    frequencies = [F.abs("name.rarity"), F.lit(0.0), F.abs("contact.rarity")]
    comparison_vectors = best_agreements.select("low", "high", *levels, *frequencies)
    return comparison_vectors.toDF(
        "low", "high", *LEVEL_COLUMNS, *(f"{field}_frequency" for field in MATCH_FIELDS)
    ).fillna(0)


def _estimate_match_weights(
    parties: DataFrame, shared_values: DataFrame, pairs: DataFrame
) -> MatchWeights:
    """Fit match weights over all record pairs, assuming that uncompared pairs agree on country at most."""
    agreement_counts = _count_agreeing_pairs(parties, shared_values)
    total_pairs = max(agreement_counts.get("anything", 0), 1)

    def agreement_rate(criterion: str) -> float:
        return min((agreement_counts.get(criterion, 0) + 0.5) / total_pairs, 1)

    # Bucket frequencies by powers of two, which leaves at most a few thousand agreement patterns.
    frequency_buckets = [
        F.floor(F.log2(f"{field}_frequency")) for field in MATCH_FIELDS
    ]
    pattern = F.array(
        *(
            F.array(f"{field}_level", F.avg(f"{field}_frequency"))
            for field in MATCH_FIELDS
        )
    )
    grouped = pairs.groupBy(*LEVEL_COLUMNS, *frequency_buckets).agg(
        pattern.alias("pattern"), F.count("*").alias("pairs")
    )
    pattern_counts = {
        tuple(map(tuple, row.pattern)): row.pairs for row in grouped.collect()
    }
    uncompared_count = max(total_pairs - sum(pattern_counts.values()), 0)
    for country_level, fraction in (
        (SAME_COUNTRY, agreement_rate("country")),
        (NONE, 1 - agreement_rate("country")),
    ):
        pattern_counts[(NONE, 0), (country_level, 0), (NONE, 0)] = (
            uncompared_count * fraction
        )

    # Most exact name matches may be true duplicates, so estimate chance agreement (u-probability) from name parts.
    name_u_probabilities = [
        agreement_rate(f"name {NEAR_NAME}"),
        agreement_rate("first_word") * agreement_rate("other_words"),
    ]
    comparisons = {
        "name": FieldComparison(
            _NAME_PRIOR, name_u_probabilities, measured=[SAME_NAME]
        ),
        "country": FieldComparison(
            _COUNTRY_PRIOR, [agreement_rate("country")], measured=[SAME_COUNTRY]
        ),
        "contact": FieldComparison(
            _CONTACT_PRIOR, [agreement_rate(f"contact {SAME_CONTACT}")]
        ),
    }
    return fit_match_weights(pattern_counts, comparisons)


def _count_agreeing_pairs(
    parties: DataFrame, shared_values: DataFrame
) -> dict[str, float]:
    """Estimate how many pairs agree at each field level and on each record attribute, using only value counts.

    Common values are handled by the term frequency adjustment, so each record counts as having one match per
    level, and a name's words count once regardless of how many records share the name.
    """
    levels = shared_values.select(
        "key", F.concat_ws(" ", "field", "level").alias("what")
    ).distinct()
    name_parts = F.split(F.concat("name", F.lit(" ")), " ", 2)
    projections = [
        parties.select(F.lit("").alias("anything"), "country"),
        parties.select("name")
        .distinct()
        .select(name_parts[0].alias("first_word"), name_parts[1].alias("other_words")),
    ]
    value_count = F.count("*").cast("double")
    attribute_values = union_all(
        df.unpivot([], None, "what", "value") for df in projections
    ).dropna()
    pairs_per_value = attribute_values.groupBy("what", "value").agg(
        (value_count * (value_count - 1) / 2).alias("pairs")
    )

    pair_counts = union_all(
        df.select("what", "pairs")
        for df in (levels.withColumn("pairs", F.lit(0.5)), pairs_per_value)
    )
    return dict(pair_counts.groupBy("what").sum("pairs").collect())
