"""Field-level upsert of schemaless JSON documents.

A collection has a key column, `seen_at` and `doc`, a JSON string of all fields except the key.
Updates have the key, `seen_at`, `doc` as a variant, and ordering columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    count_if,
    create_map,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    max_by,
    parse_json,
    struct,
    to_json,
    to_variant_object,
    transform,
    when,
)

from starload.functions.json_values import (
    allow_duplicate_keys,
    as_fields,
    parse_json_strict,
)
from starload.operators.conform import prevent_filter_pushdown, union_by_name
from starload.operators.dedup import aggregate_by
from starload.operators.joins import lookup_join
from starload.operators.sizing import with_join_hint, materialize_if_large
from starload.scratch import materialize

OUTCOMES = ("inserted", "updated", "unchanged", "untouched")
MAX_UNCOMPACTED_UPDATES = 32


def parse_documents(collection: DataFrame) -> DataFrame:
    """Parse `doc` from a JSON string into a variant, or null if it is malformed."""
    allow_duplicate_keys(collection.sparkSession)
    return prevent_filter_pushdown(
        collection.withColumn("doc", parse_json_strict(col("doc"))), "doc"
    )


def body_fields(doc: Column, key: str) -> Column:
    """Return the top-level fields of a parsed document, excluding its key."""
    return map_filter(as_fields(doc), lambda name, _: name != key)


def _compact_hot_key_updates(
    updates: DataFrame, hot_keys: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return updates as `delivery` and `doc`, compacting those of hot keys to the latest value per field."""
    patches = updates.select(key, struct(*order_by, "seen_at").alias("delivery"), "doc")
    cold_patches, hot_patches = (
        lookup_join(patches, hot_keys, [key], how, ["delivery"])
        for how in ("left_anti", "left_semi")
    )
    fields = hot_patches.select(
        key, "delivery", explode_outer(as_fields(col("doc"))).alias("name", "value")
    )
    latest_field = to_variant_object(create_map("name", max_by("value", "delivery")))
    aggregates = F.max("delivery").alias("delivery"), when(
        isnotnull("name"), latest_field
    ).alias("doc")
    return cold_patches.unionByName(
        aggregate_by(fields, [key, "name"], *aggregates).drop("name")
    )


def _compare_deliveries(a: Column, b: Column) -> Column:
    return (
        when(a["delivery"] < b["delivery"], -1)
        .when(a["delivery"] > b["delivery"], 1)
        .otherwise(0)
    )


def _apply_patch(fields: Column, patch: Column) -> Column:
    return map_concat(
        map_filter(fields, lambda name, _: ~map_contains_key(patch, name)), patch
    )


def merge_updates(
    stored: DataFrame, updates: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the merged document for each key in `updates`, with `previous_doc` and `previous_seen_at` (null if new).

    An incoming field overwrites the stored one, even with an explicit null. Omitted fields are
    preserved, and nested values are replaced rather than deep-merged. The merge is idempotent.

    Regardless of how many updates a key has, its task collects at most `MAX_UNCOMPACTED_UPDATES` documents
    or one document's worth of fields. The updates are scanned three times, so they should be cached.
    """
    allow_duplicate_keys(stored.sparkSession)
    update_counts = materialize(updates.groupBy(key).count())
    hot_keys = materialize_if_large(
        update_counts.filter(col("count") > MAX_UNCOMPACTED_UPDATES).select(key)
    )
    matched = stored.join(with_join_hint(update_counts), key, "left_semi")
    previous = matched.selectExpr(
        key, "doc AS previous_doc", "seen_at AS previous_seen_at"
    )
    grouped = aggregate_by(
        union_by_name(
            _compact_hot_key_updates(updates, hot_keys, key, order_by), previous
        ),
        [key],
        F.max("delivery")["seen_at"].alias("seen_at"),
        collect_list(when(isnotnull("delivery"), struct("delivery", "doc"))).alias(
            "patches"
        ),
        *[F.max(name).alias(name) for name in previous.columns[1:]],
    )
    merged = aggregate(
        transform(
            array_sort("patches", _compare_deliveries),
            lambda patch: body_fields(patch["doc"], key),
        ),
        body_fields(parse_json_strict(col("previous_doc")), key),
        _apply_patch,
    )
    return grouped.select(
        key, "seen_at", to_json(merged).alias("doc"), *previous.columns[1:]
    )


def filter_changed(merged: DataFrame) -> DataFrame:
    """Filter the result of `merge_updates` to the new or changed documents that need to be written."""
    is_unchanged = col("doc").eqNullSafe(col("previous_doc")) & col(
        "seen_at"
    ).eqNullSafe(col("previous_seen_at"))
    return prevent_filter_pushdown(merged, "doc").filter(~is_unchanged)


def _canonical_json(doc: Column) -> Column:
    """Return JSON with sorted keys and normalized numbers, so that values such as 1e2 and 100 compare equal."""
    sorted_json = to_json(as_fields(parse_json_strict(doc)))
    return to_json(parse_json(sorted_json))


def count_outcomes(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Count `documents` per `outcome`, given the result of `merge_updates`."""
    outcome = (
        when(isnull("previous_doc"), "inserted")
        .when(
            _canonical_json(col("doc")) == _canonical_json(col("previous_doc")),
            "unchanged",
        )
        .otherwise("updated")
    )
    labels = merged.select(outcome.alias("label")).union(stored.select(lit("stored")))
    labels_to_count = ("inserted", "updated", "unchanged", "stored")
    return (
        labels.agg(
            *[count_if(col("label") == label).alias(label) for label in labels_to_count]
        )
        .withColumn("untouched", expr("stored - updated - unchanged"))
        .unpivot([], list(OUTCOMES), "outcome", "documents")
    )
