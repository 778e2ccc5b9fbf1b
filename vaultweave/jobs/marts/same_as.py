"""Entity resolution: same-as links between customer keys that refer to the same entity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import (
    RUN_TIME,
    EffectivitySatellite,
    Link,
    Satellite,
    Stage,
    VaultModel,
)
from vaultweave.conventions import DEFAULT_CONVENTIONS
from vaultweave.functions import hex_hashes, normalized
from vaultweave.jobs.steps import (
    DEFAULT_RUN_TIME,
    create_empty_vault,
    read,
    read_latest_extract,
    get_latest_run_time,
    overwrite_and_read,
)
from vaultweave.operators.business import get_current_versions, get_active_relationships
from vaultweave.operators.clusters import clusters, build_shared_value_edges
from vaultweave.operators.duplicates import LEVEL_COLUMNS, score_candidate_pairs
from vaultweave.operators.near_names import find_fuzzy_links, find_fuzzy_pairs
from vaultweave.sources.deliveries import get_latest_delivery_date

# Contact values with this suffix are placeholders shared by many unrelated customers.
PLACEHOLDER_SUFFIX = ".INVALID"

_CLUSTER_STAGE = Stage(
    name="stg_cluster",
    source="clusters",
    derived={"last_updated": RUN_TIME, "dv_source": "!shared_contacts"},
    hashed={"hk_same_as": ["hk_customer", "master_hk_customer"]},
    ghost=False,
)
_MATCH_STAGE = Stage(
    name="stg_match",
    source="likely_duplicates",
    derived={
        "left_custkey": "low",
        "right_custkey": "high",
        "last_updated": RUN_TIME,
        "dv_source": "!match_model",
    },
    hashed={
        "hk_same_as": ["left_custkey", "right_custkey"],
        "left_hk_customer": "left_custkey",
        "right_hk_customer": "right_custkey",
    },
)
_MATCH_LINK = Link(
    name="same_as_l",
    stage="stg_match",
    key="hk_same_as",
    hub_keys=["left_hk_customer", "right_hk_customer"],
)
_MATCH_SATELLITE = Satellite(
    name="same_as_s",
    stage="stg_match",
    key="hk_same_as",
    hashdiff="hd_same_as_s",
    payload=[
        "left_custkey",
        "right_custkey",
        "master_custkey",
        *LEVEL_COLUMNS,
        "match_weight",
        "confidence",
    ],
)
_MATCH_EFFECTIVITY = EffectivitySatellite(
    name="same_as_es", stage="stg_match", key="hk_same_as"
)


def same_as_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Cluster customers by shared email or phone and write a same-as link from each to its master record."""
    contacts = read(spark, data_dir, "contact_ms").where(
        ~DEFAULT_CONVENTIONS.is_ghost("hk_customer")
    )
    identifiers = (
        get_current_versions(contacts, key="hk_customer", multi_active_key="contact_no")
        .where(F.col("contact_type").isin("email", "phone"))
        .select("hk_customer", _normalize_contact())
        .dropna()
    )
    mapping = clusters(
        contacts,
        build_shared_value_edges(identifiers, key="hk_customer", value="contact"),
        key="hk_customer",
    )
    link = overwrite_and_read(
        _CLUSTER_STAGE.apply(mapping, run_time), out_dir, "customer_same_as"
    )
    return hex_hashes(link.select(*mapping.columns))


def same_as_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer pairs in the latest extract whose names are within edit distance 1."""
    pairs = find_fuzzy_pairs(
        read_latest_extract(spark, data_dir, "customer_extract"),
        key="c_custkey",
        name="c_name",
    )
    return pairs.toDF("left_custkey", "right_custkey", "distance")


def same_as_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a linear-size representation of :func:`same_as_name_candidates`.

    Each customer links to the smallest key with the same name. These representative keys link to each other when
    their names are one edit apart.
    """
    links = find_fuzzy_links(
        read_latest_extract(spark, data_dir, "customer_extract"),
        key="c_custkey",
        name="c_name",
    )
    return links.toDF("left_custkey", "right_custkey", "distance")


def same_as_match_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Load likely duplicate customers into a same-as link, with match details and confidence in its satellite.

    Match weights for exact or fuzzy name matches, country and shared contacts are learned from the data.
    ``master_custkey`` is the smallest key in the pair's connected component. The run time comes from the latest
    extract, so each new extract is loaded and end-dates the pairs that no longer match.
    """
    customers = read_latest_extract(spark, data_dir, "customer_extract")
    records = customers.withColumnsRenamed({"c_name": "name", "c_country": "country"})
    contacts = (
        read_latest_extract(spark, data_dir, "contact_extract")
        .select("c_custkey", _normalize_contact())
        .dropna()
    )
    pairs, _ = score_candidate_pairs(records, contacts, key="c_custkey")
    matches = pairs.where(F.col("confidence") >= min_confidence)
    master_keys = clusters(matches, matches, key="high").select(
        "high", F.col("master_high").alias("master_custkey")
    )

    vault = create_empty_vault(
        spark,
        out_dir,
        VaultModel([_MATCH_STAGE, _MATCH_LINK, _MATCH_SATELLITE, _MATCH_EFFECTIVITY]),
    )
    run_time = get_latest_run_time(
        get_latest_delivery_date(read(spark, data_dir, name))
        for name in ("customer_extract", "contact_extract")
    )
    vault.load({_MATCH_STAGE.source: matches.join(master_keys, "high")}, run_time)
    link = get_active_relationships(
        vault.history(_MATCH_LINK.name),
        vault.history(_MATCH_EFFECTIVITY.name),
        "hk_same_as",
    )
    match_details = get_current_versions(
        vault.history(_MATCH_SATELLITE.name), key="hk_same_as"
    )
    match_details = match_details.select("hk_same_as", *_MATCH_SATELLITE.payload)
    return hex_hashes(link.join(match_details, "hk_same_as"))


def _normalize_contact() -> Column:
    """Return a ``contact`` struct of type and normalized value, or null if the value is empty or a placeholder."""
    value = normalized("contact_value")
    return F.when(
        ~value.endswith(PLACEHOLDER_SUFFIX),
        F.struct("contact_type", value.alias("value")),
    ).alias("contact")
