"""Warehouse model definitions. Jobs derive any model variants they need from these."""

from __future__ import annotations

from dataclasses import replace

from vaultweave import (
    RUN_TIME,
    BusinessHub,
    BusinessLink,
    BusinessSatellite,
    EffectivitySatellite,
    Hub,
    Intake,
    Link,
    MultiActiveSatellite,
    Satellite,
    Stage,
    VaultModel,
)

PRODUCT_KEY = ("company_code", "article_no")
CUSTOMER_PAYLOAD = ("c_name", "c_segment", "c_acctbal")

# Changes to an order are sequenced by these columns, regardless of arrival time.
CHANGE_SORT_COLUMNS = ("changed_at", "change_id")

CUSTOMER_STAGE = Stage(
    name="stg_customer",
    source="customer_extract",
    derived={"dv_source": "!crm", "last_updated": "modified_at"},
    hashed={"hk_customer": "c_custkey"},
)
CONTACT_STAGE = Stage(
    name="stg_contact",
    source="contact_extract",
    derived={"dv_source": "!contacts", "last_updated": "modified_at"},
    hashed={"hk_customer": "c_custkey"},
    ghost=False,
)
SUBSCRIPTION_STAGE = Stage(
    name="stg_subscription",
    source="subscription_extract",
    derived={"dv_source": "!billing", "last_updated": "modified_at"},
    hashed={
        "hk_subscription": ["subscription_id", "c_custkey", *PRODUCT_KEY],
        "hk_customer": "c_custkey",
        "hk_product": PRODUCT_KEY,
    },
)
PRODUCT_STAGE = Stage(
    name="stg_product",
    source="product_extract",
    derived={
        "dv_source": "!catalog",
        "last_updated": "cast(extract_date as timestamp_ntz)",
    },
    hashed={"hk_product": PRODUCT_KEY},
)
ORDER_STAGE = Stage(
    name="stg_order",
    source="order_feed",
    derived={"dv_source": "!orders", "last_updated": "changed_at"},
    hashed={
        "hk_order": "o_orderkey",
        "hk_customer": "c_custkey",
        "hk_product": "company_code, article_no",
        "hk_order_link": ["o_orderkey", "c_custkey", *PRODUCT_KEY],
    },
)

CUSTOMER_HUB = Hub(
    name="customer_h", stage="stg_customer", key="hk_customer", business_key="c_custkey"
)
CUSTOMER_EFFECTIVITY = EffectivitySatellite(
    name="customer_es", stage="stg_customer", key="hk_customer"
)
CUSTOMER_SATELLITE = Satellite(
    name="customer_s",
    stage="stg_customer",
    key="hk_customer",
    hashdiff="hd_customer_s",
    payload=CUSTOMER_PAYLOAD,
    personal="c_name",
)
CONTACT_SATELLITE = MultiActiveSatellite(
    name="contact_ms",
    stage="stg_contact",
    key="hk_customer",
    multi_active_key="contact_no",
    hashdiff="hd_contact_ms",
    payload=["contact_type", "contact_value", "is_verified"],
    personal="contact_value",
)
SUBSCRIPTION_EFFECTIVITY = EffectivitySatellite(
    name="subscription_es", stage="stg_subscription", key="hk_subscription"
)
ORDER_SATELLITE = Satellite(
    name="order_s",
    stage="stg_order",
    key="hk_order",
    hashdiff="hd_order_s",
    payload=["o_status", "o_quantity", "o_total"],
    intake=Intake.NEWEST,
    order_by="change_id",
)

WAREHOUSE = VaultModel(
    [
        # Customers and contacts
        CUSTOMER_STAGE,
        CONTACT_STAGE,
        CUSTOMER_HUB,
        CUSTOMER_EFFECTIVITY,
        CUSTOMER_SATELLITE,
        CONTACT_SATELLITE,
        BusinessHub(name="customer_bh", hub="customer_h", effectivity="customer_es"),
        BusinessSatellite(
            name="customer_bs", parent="customer_bh", satellite="customer_s"
        ),
        BusinessSatellite(
            name="contact_bs", parent="customer_bh", satellite="contact_ms"
        ),
        # Products
        PRODUCT_STAGE,
        Hub(
            name="product_h",
            stage="stg_product",
            key="hk_product",
            business_key=PRODUCT_KEY,
        ),
        EffectivitySatellite(name="product_es", stage="stg_product", key="hk_product"),
        BusinessHub(name="product_bh", hub="product_h", effectivity="product_es"),
        # Subscriptions
        SUBSCRIPTION_STAGE,
        Link(
            name="subscription_l",
            stage="stg_subscription",
            key="hk_subscription",
            hub_keys=["hk_customer", "hk_product"],
        ),
        SUBSCRIPTION_EFFECTIVITY,
        Satellite(
            name="subscription_s",
            stage="stg_subscription",
            key="hk_subscription",
            hashdiff="hd_subscription_s",
            payload=["seats", "monthly_fee"],
        ),
        BusinessLink(
            name="subscription_bl",
            link="subscription_l",
            effectivity="subscription_es",
            hubs=["customer_bh", "product_bh"],
        ),
        BusinessSatellite(
            name="subscription_bs", parent="subscription_bl", satellite="subscription_s"
        ),
        # Orders
        ORDER_STAGE,
        Hub(
            name="order_h", stage="stg_order", key="hk_order", business_key="o_orderkey"
        ),
        Link(
            name="order_l",
            stage="stg_order",
            key="hk_order_link",
            hub_keys=["hk_order", "hk_customer", "hk_product"],
        ),
        ORDER_SATELLITE,
    ]
)


def with_derived(stage: Stage, **derived: str) -> Stage:
    """Return a copy of ``stage`` with derived columns added or overridden."""
    return replace(stage, derived={**stage.derived, **derived})


def with_load_time(stage: Stage, load_time: str) -> Stage:
    """Return a copy of ``stage`` that uses the given column, or the run time, as its load timestamp."""
    return with_derived(stage, last_updated=load_time)


# Variant for sources with unreliable change timestamps: every row uses the run time as its load timestamp.
RUN_TIME_WAREHOUSE = WAREHOUSE.with_models(
    *(with_load_time(stage, RUN_TIME) for stage in WAREHOUSE.all(Stage))
)
