"""The warehouse's file feeds: the web shop's JSON Lines and the credit agency's CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, LongType, TimestampNTZType

from vaultweave import Stage
from vaultweave.jobs.steps import read
from vaultweave.sources.lines import CsvLines, Field, JsonLines

WEBSHOP_CUSTOMER_ID = Field("customer_id", LongType(), reject_as="key", required=True)
WEBSHOP_LINE_FORMAT = JsonLines(
    [
        WEBSHOP_CUSTOMER_ID,
        Field("updated_at", TimestampNTZType(), reject_as="time", required=True),
        Field("email"),
        Field("newsletter", BooleanType()),
        Field("city", path="address.city"),
        Field("language"),
    ]
)
WEBSHOP_STAGE = Stage(
    name="stg_webshop",
    source="webshop",
    derived={
        "c_custkey": "customer_id",
        "dv_source": "!webshop",
        "last_updated": "updated_at",
    },
    hashed={"hk_customer": "c_custkey"},
    ghost=False,
)

CREDIT_LINE_FORMAT = CsvLines(
    [
        Field(
            "customer_id",
            LongType(),
            reject_as="key",
            required=True,
            pattern="[0-9]{1,18}",
        ),
        Field("rating"),
        Field("credit_limit", DecimalType(18, 2), reject_as="amount"),
        Field("remark"),
    ]
)
CREDIT_STAGE = Stage(
    name="stg_credit",
    source="credit",
    derived={
        "c_custkey": "customer_id",
        "dv_source": "!credit",
        "last_updated": "received_at",
    },
    hashed={"hk_customer": "c_custkey"},
    ghost=False,
)


def read_landing_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw landing lines for the given feed."""
    return (
        read(spark, data_dir, "landing_lines").where(F.col("feed") == feed).drop("feed")
    )
