"""Call filters and the number-prefix key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_LENGTH = 4
# Default for a missing calling number in the all-calls counter.
MISSING_NUMBER = "+0000"
# Country codes the narrower detector variant leaves out.
EXCLUDED_COUNTRIES = ("CA", "US")


def number_prefix(address: Column, length: int = PREFIX_LENGTH) -> Column:
    """First ``length`` characters of the number, or all of it when shorter."""
    return F.substring(address, 1, length)


def is_international(address: Column) -> Column:
    """A number that starts with '+' but not '+1' (exact characters, no trimming)."""
    return address.isNotNull() & address.startswith("+") & ~address.startswith("+1")


def international_calls(calls: DataFrame, length: int = PREFIX_LENGTH) -> DataFrame:
    """Calls from international numbers, keyed by ``country_prefix``."""
    return (calls.where(is_international(F.col("from_address")))
            .withColumn("country_prefix", number_prefix(F.col("from_address"), length)))


def terminating_volte_calls(international: DataFrame) -> DataFrame:
    """International calls that terminate on the network through a VoLTE provider."""
    return international.where((F.col("direction") == "Terminating")
                               & F.col("service_provider").startswith("volte"))


def exclude_countries(calls: DataFrame, codes=EXCLUDED_COUNTRIES) -> DataFrame:
    """Calls with a known origin country code outside ``codes`` (exact match)."""
    keep = F.col("from_country_code").isNotNull()
    if codes:
        keep = keep & ~F.col("from_country_code").isin(list(codes))
    return calls.where(keep)


def with_default_prefix(calls: DataFrame, default: str = MISSING_NUMBER,
                        length: int = PREFIX_LENGTH) -> DataFrame:
    """Prefix of every call, a missing number counting as ``default``."""
    return calls.withColumn(
        "country_prefix", number_prefix(F.coalesce(F.col("from_address"), F.lit(default)), length))
