"""Equi-joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starload.operators.sizing import (
    with_join_hint,
    fits_broadcast,
    sample_rows,
    materialize_if_large,
)
from starload.scratch import materialize


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using null-safe equality.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. See `lookup_joins` for the strategy. Set `balanced`
    if no key has more rows than one task can handle, to skip the two passes over `df` that detect skew.
    """
    if balanced:
        return _null_safe_join(
            df, with_join_hint(materialize_if_large(lookup)), on, how
        )
    return lookup_joins(df, {tuple(on): lookup}, how, spread_by)


def lookup_joins(
    df: DataFrame,
    lookups: Mapping[tuple[str, ...], DataFrame],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join `df` to several lookup tables, given as a mapping from join key columns to table.

    Lookups within the broadcast threshold are broadcast. Larger ones use a join salted on the hot
    keys, which are detected from one shared sample of `df`. `spread_by` lists the columns hashed into
    the salt (all by default), which should distinguish rows with the same key.
    """
    pending = {on: materialize_if_large(table) for on, table in lookups.items()}
    large_lookup_keys = [
        on for on, table in pending.items() if not fits_broadcast(table)
    ]
    if large_lookup_keys:
        row_hash = xxhash64(*(spread_by or df.columns))
        key_columns = dict.fromkeys(name for on in large_lookup_keys for name in on)
        sample = materialize(
            sample_rows(df.select(row_hash.alias("_row_hash"), *key_columns))
        )
        for on in large_lookup_keys:
            df = _salted_join(df, pending.pop(on), on, how, sample, row_hash)
    for on, table in pending.items():
        df = _null_safe_join(df, with_join_hint(table), on, how)
    return df


def filter_matching_keys(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the existing rows whose key is in `incoming`. A small batch avoids shuffling `existing`."""
    return existing.join(
        with_join_hint(materialize_if_large(incoming.select(key).distinct())),
        key,
        "left_semi",
    )


def filter_new_keys(incoming: DataFrame, existing: DataFrame, *keys: str) -> DataFrame:
    """Return the incoming rows whose key is not in `existing`. Both inputs must have one row per key.

    An anti join can only broadcast its right side. If the existing keys are too large but `incoming` is
    small, they are first semi-joined to the incoming keys, which makes them small enough to broadcast.
    """
    existing_keys = existing.select(*keys)
    if not fits_broadcast(existing_keys):
        incoming = materialize_if_large(incoming)
        if fits_broadcast(incoming):
            existing_keys = broadcast(
                existing_keys.join(
                    broadcast(incoming.select(*keys)), list(keys), "left_semi"
                )
            )
    return incoming.join(existing_keys, list(keys), "left_anti")


def semi_join_by_id(
    df: DataFrame, ids: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to `ids` on columns that uniquely identify a row, so the join cannot be skewed."""
    row_hash = xxhash64(*id_columns).alias("_row_hash")
    left = df.select("*", row_hash)
    right = with_join_hint(ids).select(row_hash, *id_columns)
    return _null_safe_join(left, right, ["_row_hash", *id_columns], "left_semi").drop(
        "_row_hash"
    )


def _null_safe_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    sample: DataFrame,
    row_hash: Column,
) -> DataFrame:
    """Join with n salt values for a key sampled n times, replicating only the lookup rows of those keys."""
    # Equal numbers of different widths hash differently, so both sides are hashed in their common type.
    key_schema = df.select(*on).union(lookup.select(*on)).schema
    key_hash = xxhash64(
        *[col(key.name).cast(key.dataType) for key in key_schema]
    ).alias("_key_hash")
    # The sample size is bounded, so aggregate it in one partition to avoid a shuffle.
    salt_counts = broadcast(
        sample.coalesce(1).groupBy(key_hash).agg(count("*").alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        side = side.select("*", key_hash).join(salt_counts, "_key_hash", "left")
        return side.withColumn("_salt", salt).drop("_salts")

    left = add_salt(df, pmod(row_hash, num_salts))
    right = with_join_hint(
        add_salt(lookup, explode(sequence(lit(0), num_salts - 1))), sized_like=lookup
    )
    return _null_safe_join(left, right, ["_key_hash", "_salt", *on], how).drop(
        "_key_hash", "_salt"
    )
