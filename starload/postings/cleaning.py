"""Normalise the staged values used to build dimension members.

Surrogate keys are hashes of these values, so changing a rule changes the keys. This applies even to
fixes for quirks such as the leading space left in job board names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_replace

from starload.functions.text import (
    null_if_token,
    recode,
    remove_substring,
    split_piece,
    truncate_after,
)
from starload.operators.conform import map_columns
from starload.operators.dedup import deduplicate_rows
from starload.postings.schema import DIMENSIONS, FIELDS, TEXT_FIELDS

# Maps source pay periods to their stored values.
PAY_PERIODS = {"a year": "yearly", "an hour": "hourly", "a month": "monthly"}
# Default for a missing city or state.
UNSPECIFIED_LOCATION = "anywhere"


def without_via(via: Column) -> Column:
    """The board as it is loaded: `via Aviation Jobs` becomes ` Ation Jobs`."""
    return remove_substring(via, "via")


def without_via_prefix(via: Column) -> Column:
    """The board without only a leading `via`: `via Aviation Jobs` becomes `Aviation Jobs`."""
    return regexp_replace(via, r"\Avia\s+", "")


def normalise_member_name(name: Column) -> Column:
    """Lowercase a dimension member name, returning null if the result is a null token."""
    return null_if_token(lower(name))


def normalise(staged_df: DataFrame, prefix_only_boards: bool = False) -> DataFrame:
    """Apply row-level cleaning rules and replace `location` with `city` and `state`.

    The input must not contain null tokens. Rows produced by `staging` meet this requirement.
    """
    city, state = (split_piece(col("location"), ", ", index) for index in (0, 1))
    df = staged_df.withColumns(
        {
            "via": (without_via_prefix if prefix_only_boards else without_via)(
                col("via")
            ),
            "salary_type": recode(col("salary_type"), PAY_PERIODS),
            "city": coalesce(
                truncate_after(city, "United States"), lit(UNSPECIFIED_LOCATION)
            ),
            "state": coalesce(state, lit(UNSPECIFIED_LOCATION)),
        }
    )
    attribute_columns = [dimension.attribute for dimension in DIMENSIONS]
    return map_columns(
        map_columns(df, lower, attribute_columns), null_if_token, attribute_columns
    ).drop("location")


def replace_null_tokens(staged_df: DataFrame) -> DataFrame:
    """Replace null tokens with nulls in externally staged rows."""
    return map_columns(staged_df, null_if_token, TEXT_FIELDS)


def clean(staged_df: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping the lowest `stage_id`, and normalise the remaining rows."""
    return normalise(
        deduplicate_rows(
            replace_null_tokens(staged_df.select("stage_id", *FIELDS)), "stage_id"
        )
    )
