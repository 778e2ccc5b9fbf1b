"""A small synthetic warehouse that covers the edge cases allowed by the table contracts.

Values are sampled from small pools to force key collisions and timestamp ties. Timestamps fall before, at and
after their load times, and each source skips a different day. Stored tables have unmatched keys and may be
missing the ghost record.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet

from tests.support import (
    AUDIT_FIELDS,
    EFFECTIVITY_SCHEMA,
    GHOST_KEY,
    GHOST_TIME,
    END_OF_TIME,
    make_arrow_table,
    md5,
)
from vaultweave.jobs.loads.streams import ORDER_FEED_SCHEMA

MONEY_TYPE = "decimal(18,2)"
EXTRACT_FIELDS = "extract_date date, modified_at timestamp_ntz"
PRODUCT_KEY_FIELDS = "company_code string, article_no string"
CUSTOMER_FIELDS = f"c_name string, c_segment string, c_acctbal {MONEY_TYPE}"
CUSTOMER_DETAIL_FIELDS = "c_country string, c_comment string, c_parentkey long"
SUBSCRIPTION_FIELDS = f"seats int, monthly_fee {MONEY_TYPE}"
PLANT_KEY_FIELDS = "plant_company string, plant_no string"
CONTACT_FIELDS = "contact_type string, contact_value string, is_verified boolean"
SCHEMAS = {
    "customer_extract": f"c_custkey long, {EXTRACT_FIELDS}, {CUSTOMER_FIELDS}, {CUSTOMER_DETAIL_FIELDS}",
    "contact_extract": f"c_custkey long, contact_no long, {EXTRACT_FIELDS}, {CONTACT_FIELDS}",
    "subscription_extract": f"subscription_id long, {EXTRACT_FIELDS}, c_custkey long, {PRODUCT_KEY_FIELDS}, {SUBSCRIPTION_FIELDS}",
    "product_extract": f"{PRODUCT_KEY_FIELDS}, extract_date date, p_name string, p_price {MONEY_TYPE}, {PLANT_KEY_FIELDS}",
    "order_feed": ORDER_FEED_SCHEMA,
    "landing_lines": "line_id long, feed string, file_name string, received_at timestamp_ntz, body string",
    "customer_h": f"hk_customer binary, c_custkey long, {AUDIT_FIELDS}",
    "customer_s": f"hk_customer binary, hd_customer_s binary, {AUDIT_FIELDS}, {CUSTOMER_FIELDS}",
    "customer_es": EFFECTIVITY_SCHEMA.replace("hk", "hk_customer"),
    "contact_ms": f"hk_customer binary, contact_no long, hd_contact_ms binary, {AUDIT_FIELDS}, {CONTACT_FIELDS}, is_deleted boolean",
    "subscription_l": f"hk_subscription binary, hk_customer binary, hk_product binary, {AUDIT_FIELDS}",
    "subscription_es": EFFECTIVITY_SCHEMA.replace("hk", "hk_subscription"),
}

CUSTOMER_KEYS = range(1, 41)
TEXTS = [
    None,
    "",
    " ",
    "\t",
    "a",
    "A ",
    "ab",
    "b",
    "a||b",
    "^^",
    "straße",
    "STRASSE",
    "x@y.invalid",
    "📦",
]
KEY_PARTS = [None, "", " ", "-", "A", "A", "a", "A-", "-B", "B", "B"]
AMOUNTS = [
    None,
    Decimal("0.00"),
    Decimal("0.50"),
    Decimal("-12.00"),
    Decimal("9999999999999999.99"),
]
FLAGS = [None, True, False, False]
RUN_DAYS = [date(2025, 3, day) for day in (1, 2, 3, 4, 9)]
PAST_TIMESTAMPS = [
    datetime(2023, 12, 31),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
]
PAST_TIMESTAMPS += [datetime(2024, month, 1) for month in (1, 7, 10)] + [
    datetime(2025, 1, 1),
    datetime(2025, 2, 28, 6),
]
RUN_DAY_TIMESTAMPS = [
    datetime(2025, 3, day.day, hour) for day in RUN_DAYS for hour in (2, 6, 23)
]


def hash_key(*fields):
    key_parts = ["" if field is None else str(field) for field in fields]
    return md5("-".join(key_parts)) if any(key_parts) else GHOST_KEY


def hashdiff(*values):
    return md5(
        "||".join(
            ("" if value is None else str(value)).strip(" ").upper() or "^^"
            for value in values
        )
    )


class EdgeCaseWarehouse:
    """Test data generator. Each table's rows come from the method of the same name."""

    def __init__(self, seed):
        self.chance = random.Random(seed)
        self.pick = self.chance.choice
        self.customers = {
            key: self.values(TEXTS, TEXTS, AMOUNTS) for key in CUSTOMER_KEYS
        }
        self.contacts = {
            (key, contact_no): self.contact()
            for key in CUSTOMER_KEYS
            for contact_no in (1, 2, 3)
        }
        self.subscriptions = {
            subscription_id: self.relationship() for subscription_id in range(60)
        }

    def write(self, output_dir):
        for table_name, schema in SCHEMAS.items():
            rows = list(getattr(self, table_name)())
            if table_name not in ("landing_lines", "customer_h", "subscription_l"):
                rows += self.some(rows, 0.2)
            self.chance.shuffle(rows)
            pyarrow.parquet.write_table(
                make_arrow_table(schema, rows), f"{output_dir}/{table_name}.parquet"
            )

    def values(self, *choices):
        return tuple(map(self.pick, choices))

    def some(self, items, fraction=0.8):
        return [item for item in items if self.chance.random() < fraction]

    def mostly(self, default, alternative):
        return default if self.chance.random() < 0.8 else alternative

    def contact(self):
        return self.values(
            ["email", "email", "EMAIL", "phone", "postal", None],
            TEXTS + list("cdefghijklm"),
            FLAGS,
        )

    def relationship(self):
        return self.values([None, None, 99, *CUSTOMER_KEYS], KEY_PARTS, KEY_PARTS)

    def extracts(self, keys):
        for day in self.chance.sample(RUN_DAYS, 4):
            timestamps = [
                ts
                for ts in PAST_TIMESTAMPS[-2:] + RUN_DAY_TIMESTAMPS
                if ts.date() <= day + timedelta(days=1)
            ]
            for key in self.some(keys, self.pick([0.7, 0.95])):
                yield key, day, self.pick(timestamps)

    def stamps(self):
        timestamps = self.some(PAST_TIMESTAMPS, 0.3) + self.some(
            RUN_DAY_TIMESTAMPS[:4], 0.05
        )
        return [(ts, self.pick(["crm", "CRM"])) for ts in timestamps]

    def customer_extract(self):
        for key, *extract_metadata in self.extracts(CUSTOMER_KEYS):
            payload = self.mostly(
                self.customers[key], self.values(TEXTS, TEXTS, AMOUNTS)
            )
            details = self.values(
                ["XA", "xa", None], TEXTS[:5], [None, key - 1, key // 2, key + 3]
            )
            yield key, *extract_metadata, *payload, *details

    def contact_extract(self):
        for key, *extract_metadata in self.extracts(self.contacts):
            yield *key, *extract_metadata, *self.mostly(
                self.contacts[key], self.contact()
            )

    def subscription_extract(self):
        for key, *extract_metadata in self.extracts(self.subscriptions):
            foreign_keys = self.mostly(
                self.subscriptions[key],
                self.mostly(self.subscriptions[key], self.relationship()),
            )
            yield key, *extract_metadata, *foreign_keys, *self.values(
                [None, 1], AMOUNTS[:2]
            )

    def product_extract(self):
        for _, day, _ in self.extracts(range(60)):
            yield *self.values(KEY_PARTS, KEY_PARTS), day, *self.values(
                TEXTS, AMOUNTS, KEY_PARTS, KEY_PARTS
            )

    def order_feed(self):
        for change_id in range(300):
            order_id = self.mostly(self.chance.randrange(60), 0)
            foreign_keys = self.mostly(
                self.subscriptions[order_id], self.relationship()
            )
            received_at = self.pick(RUN_DAY_TIMESTAMPS)
            changed_at = received_at - timedelta(
                hours=self.pick([-4, 0, 1, 1.0001, 4, 24, 48])
            )
            payload = self.values(
                ["open", "OPEN ", None],
                [1, 1, None],
                AMOUNTS[:2],
                TEXTS,
                PAST_TIMESTAMPS,
            )
            yield change_id, order_id, *foreign_keys, *payload, changed_at, received_at

    def landing_lines(self):
        for line_id in range(0, 300, 2):
            address = dict(
                zip(["city", "zip"], self.values([1, *TEXTS], TEXTS[:6]), strict=True)
            )
            record = {
                "customer_id": self.mostly(
                    self.pick([1, 2, 3, -4]), self.pick([None, "1", 1.5, 2**63])
                ),
                "updated_at": self.mostly(
                    self.pick(PAST_TIMESTAMPS).isoformat(),
                    self.pick([None, 1, "2025-02-29T00:00:00"]),
                ),
                "email": self.pick([7, *TEXTS]),
                "newsletter": self.pick(["true", *FLAGS]),
                "address": self.mostly(address, self.pick([None, "Ulm", [address]])),
            }
            remarks = ['"a,""b"', 'a"', '"a']
            fields = self.values(
                ["1", "007", '"2"', "-1"],
                ["", " A"],
                ["", "1.5", "-0", "1.234"],
                remarks,
            )
            file_index = self.chance.randrange(len(RUN_DAY_TIMESTAMPS))
            bodies = {
                "webshop": json.dumps(record, indent=self.mostly(None, 1)),
                "credit": ",".join(fields),
            }
            for offset, (feed, body) in enumerate(bodies.items()):
                malformed_body = self.pick([None, "", body[:-3], body + ",x"])
                yield line_id + offset, feed, f"{feed}/{file_index} *.txt", RUN_DAY_TIMESTAMPS[
                    file_index
                ], self.mostly(
                    body, malformed_body
                )

    def customer_h(self):
        for key in self.some([None, *CUSTOMER_KEYS]):
            yield hash_key(key), self.mostly(key, None), self.pick(
                PAST_TIMESTAMPS
            ), "crm"

    def customer_s(self):
        for key in self.some([None, *CUSTOMER_KEYS]):
            for audit_values in self.stamps():
                name, segment, balance = self.mostly(
                    self.customers[key or 1], self.values(TEXTS, TEXTS, AMOUNTS)
                )
                stored_hashdiff = self.mostly(
                    hashdiff(balance, name, segment), GHOST_KEY
                )
                yield hash_key(
                    key
                ), stored_hashdiff, *audit_values, name, segment, balance

    def contact_ms(self):
        yield GHOST_KEY, 1, GHOST_KEY, GHOST_TIME, "System", "email", "a", None, False
        for key, contact_no in self.some(self.contacts):
            for audit_values in self.stamps():
                contact = self.mostly(self.contacts[key, contact_no], self.contact())
                yield hash_key(key), contact_no, hashdiff(
                    *contact
                ), *audit_values, *contact, self.pick(FLAGS)

    def subscription_l(self):
        yield GHOST_KEY, GHOST_KEY, GHOST_KEY, GHOST_TIME, "System"
        for subscription_id, (customer_key, *product_key) in self.some(
            self.subscriptions.items()
        ):
            hash_keys = (
                hash_key(subscription_id, customer_key, *product_key),
                hash_key(customer_key),
                hash_key(*product_key),
            )
            yield *hash_keys, self.pick(PAST_TIMESTAMPS), "billing"

    def customer_es(self):
        return self.effectivity(map(hash_key, CUSTOMER_KEYS))

    def subscription_es(self):
        return self.effectivity(
            hash_key(subscription_id, *foreign_keys)
            for subscription_id, foreign_keys in self.subscriptions.items()
        )

    def effectivity(self, hash_keys):
        for key in self.some([GHOST_KEY, *hash_keys], 0.9):
            for audit_values in self.stamps():
                yield key, *audit_values, self.pick(
                    PAST_TIMESTAMPS
                ), END_OF_TIME, self.pick([True, False, False])
