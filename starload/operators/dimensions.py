"""Map between dimension member names and surrogate keys.

All dimensions are processed in one long format, `(dimension, name, id)`, so that the large table is
scanned once regardless of the number of dimensions.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
)

from starload.functions.ids import mint_id
from starload.operators.conform import union_by_name
from starload.operators.dedup import aggregate_by
from starload.operators.joins import lookup_join, lookup_joins
from starload.operators.sizing import fits_broadcast, materialize_if_large
from starload.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension table with an `id` and one `attribute`, referenced by facts."""

    name: str
    attribute: str

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_id"


Members = Mapping[Dimension, DataFrame]


def _stack_columns(columns: Mapping[str, str], value_col: str) -> Column:
    entries = [
        struct(lit(dimension).alias("dimension"), col(column).alias(value_col))
        for dimension, column in columns.items()
    ]
    return inline(array(*entries))


def distinct_names(df: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Return the distinct `(dimension, name)` pairs in `df`, including null names."""
    return df.select(
        _stack_columns({d.name: d.attribute for d in dimensions}, "name")
    ).distinct()


def stack_keys(
    facts: DataFrame, dimensions: Iterable[Dimension], *passthrough_cols: str
) -> DataFrame:
    """Unpivot foreign keys into one `(dimension, id)` row per fact and dimension."""
    return facts.select(
        _stack_columns({d.name: d.key for d in dimensions}, "id"), *passthrough_cols
    )


def stack_members(members: Members) -> DataFrame:
    """Union the dimension tables into `(dimension, id, name)` rows, keeping duplicates."""
    return union_by_name(
        *[
            dim_df.select(
                lit(d.name).alias("dimension"), "id", col(d.attribute).alias("name")
            )
            for d, dim_df in members.items()
        ]
    )


def resolve_names(df: DataFrame, members: Members) -> DataFrame:
    """Build a key map of `(dimension, id, name, is_new)` for every name in `df`.

    The smallest stored id is reused; a new id is generated only if none exists. If the incoming names
    are small enough to broadcast, only the matching members are shuffled.
    """
    incoming = materialize(distinct_names(df, members))
    stored = stack_members(members)
    if fits_broadcast(incoming):
        stored = lookup_join(stored, incoming, ["dimension", "name"], "left_semi")
    names = aggregate_by(
        union_by_name(incoming, stored),
        ["dimension", "name"],
        F.min("id").alias("stored_id"),
        bool_or(isnull("id")).alias("wanted"),
    )
    return names.filter("wanted").select(
        "dimension",
        coalesce("stored_id", mint_id(col("name"))).alias("id"),
        "name",
        isnull("stored_id").alias("is_new"),
    )


def select_dimension_members(stacked: DataFrame, dimension: Dimension) -> DataFrame:
    """Select one dimension's rows from a long-format table, using the dimension table's schema."""
    members = stacked.filter(col("dimension") == dimension.name)
    return members.select("id", col("name").alias(dimension.attribute))


def attach_keys(
    df: DataFrame,
    key_map: DataFrame,
    dimensions: Iterable[Dimension],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add each dimension's surrogate key column from the result of `resolve_names`.

    If a dimension's key map is too large to broadcast, ids are generated inline and only members whose
    stored id differs are looked up. Loads never add such members, so that lookup stays small.
    """
    lookups, generated_ids = {}, {}
    for dimension in dimensions:
        members = materialize_if_large(select_dimension_members(key_map, dimension))
        if not fits_broadcast(members):
            generated_ids[dimension.key] = mint_id(col(dimension.attribute))
            members = members.filter(col("id") != generated_ids[dimension.key])
        lookups[(dimension.attribute,)] = members.withColumnRenamed("id", dimension.key)
    fallbacks = {f"_minted_{key}": value for key, value in generated_ids.items()}
    joined = lookup_joins(df.withColumns(fallbacks), lookups, spread_by=spread_by)
    return joined.withColumns(
        {key: coalesce(key, f"_minted_{key}") for key in generated_ids}
    ).drop(*fallbacks)


def attach_names(
    df: DataFrame, members: Members, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Add each dimension's name column without dropping or duplicating rows. Unmatched keys yield null."""
    lookups = {
        (d.key,): dim_df.groupBy(col("id").alias(d.key)).agg(
            F.min(d.attribute).alias(d.attribute)
        )
        for d, dim_df in members.items()
    }
    return lookup_joins(df, lookups, spread_by=spread_by)
