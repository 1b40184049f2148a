"""Read check definitions from files, so they can be kept in version control."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions import variants
from tallyward.functions.text import is_blank
from tallyward.functions.times import run_time_literal


def read_requests(
    spark: SparkSession,
    path: str,
    user: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Read definitions from JSON Lines files as ``UPSERT`` requests by ``user``.

    The request ID is a hash of the line's text, so IDs are deterministic across task retries.
    """
    return (
        spark.read.text(path)
        .filter(~is_blank("value"))
        .select(
            F.xxhash64("value").alias("request_id"),
            run_time_literal(as_of).alias("requested_at"),
            F.lit(user).cast("string").alias("requested_by"),
            F.lit("UPSERT").alias("operation"),
            variants.as_text(variants.parse_json("value", "$.check_id")).alias(
                "check_id"
            ),
            F.col("value").alias("body"),
        )
    )
