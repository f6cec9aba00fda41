"""Append new postings to the star schema.

Dimension members and origins are written first, so a failure between writes leaves no orphaned foreign
keys or facts without lineage. Every write is idempotent, so a rerun completes the load.

The staged rows are scanned three times: for job ids, for dimension values, and in full only to select
the first row per id by row position, which avoids a shuffle. Exact duplicates need not be dropped
beforehand, since they affect neither the dimension values nor the first row per id.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from starload.operators.conform import conform_to_schema, union_by_name
from starload.operators.dedup import first_per_key
from starload.operators.dimensions import (
    attach_keys,
    select_dimension_members,
    resolve_names,
    stack_members,
)
from starload.operators.joins import filter_new_keys, lookup_join
from starload.operators.places import (
    ROW_POSITION_COLUMNS,
    filter_by_row_positions,
    with_row_positions,
)
from starload.postings.schema import DIMENSIONS, FACTS, ORIGINS, STAGED_ORDER
from starload.postings.warehouse import Warehouse
from starload.scratch import materialize_with_metrics
from starload.session import run_in_parallel


class StarLoad(NamedTuple):
    """The rows appended by a load: dimension members as `(dimension, id, name)`, and facts.

    `origins` holds the source and ordering columns of each fact's staged row.
    `traced` holds both the fact and origin columns, which are stored together to avoid a join.
    """

    members: DataFrame
    facts: DataFrame
    origins: DataFrame
    traced: DataFrame

    @classmethod
    def nothing(cls, warehouse: Warehouse, origins_df: DataFrame) -> Self:
        """Return an empty result for a load with nothing to append."""
        facts_df = warehouse.facts.read().limit(0)
        origins_df = origins_df.limit(0)
        return cls(
            stack_members(warehouse.members()).limit(0),
            facts_df,
            origins_df,
            union_by_name(facts_df, origins_df),
        )

    def facts_with(self, *origin_columns: str) -> DataFrame:
        """Return the appended facts with the given origin columns."""
        return self.traced.select(*self.facts.columns, *origin_columns)


def find_new_postings(
    cleaned_df: DataFrame, warehouse: Warehouse, order: Sequence[str] = STAGED_ORDER
) -> tuple[DataFrame, int]:
    """Return the source and ordering columns of the first row per new `job_id`, and the number of new ids."""
    lineage_columns = [
        name
        for name in cleaned_df.columns
        if name in ("source", "file_id", *order, *ROW_POSITION_COLUMNS)
    ]
    first_rows_df = first_per_key(
        cleaned_df.select("job_id", *lineage_columns).filter(isnotnull("job_id")),
        ["job_id"],
        order,
    )
    origins_df, metrics = materialize_with_metrics(
        filter_new_keys(first_rows_df, warehouse.facts.read(), "job_id"), ids=count("*")
    )
    return origins_df, metrics["ids"]


def append_members(key_map_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append members flagged `is_new`, skipping dimensions that have none, and return the key map unchanged."""
    count_exprs = {
        d.name: count_if(col("is_new") & (col("dimension") == d.name))
        for d in DIMENSIONS
    }
    key_map_df, new_member_counts = materialize_with_metrics(key_map_df, **count_exprs)
    append_tasks = [
        partial(
            table.append,
            select_dimension_members(key_map_df.filter("is_new"), dimension),
        )
        for dimension, table in warehouse.dimensions.items()
        if new_member_counts[dimension.name]
    ]
    run_in_parallel(warehouse.spark, *append_tasks)
    return key_map_df


def load_members(
    cleaned_df: DataFrame,
    new_keys_df: DataFrame,
    warehouse: Warehouse,
    order: Sequence[str] = STAGED_ORDER,
) -> DataFrame:
    """Append new dimension members from all rows matching `new_keys_df`, and return those rows' key map."""
    matched_df = lookup_join(
        cleaned_df, new_keys_df, new_keys_df.columns, "left_semi", spread_by=order
    )
    return append_members(resolve_names(matched_df, warehouse.members()), warehouse)


def load_star(
    cleaned_df: DataFrame,
    warehouse: Warehouse,
    order: Sequence[str] = STAGED_ORDER,
    runs: Sequence[str] = (),
) -> StarLoad:
    """Append new dimension members from all rows with a new `job_id`, then the first row per new id as a fact.

    `order` must uniquely order the rows of each id. If `runs` lists columns, the result is equivalent to
    one load per distinct value of those columns, in ascending order.
    """
    order, cleaned_df = [*runs, *order], with_row_positions(cleaned_df)
    first_rows_df, new_id_count = find_new_postings(cleaned_df, warehouse, order)
    origins_df = first_rows_df.drop(*ROW_POSITION_COLUMNS)
    if not new_id_count:
        return StarLoad.nothing(warehouse, origins_df)
    key_map_df, _ = run_in_parallel(
        warehouse.spark,
        lambda: load_members(
            cleaned_df, origins_df.select("job_id", *runs), warehouse, order
        ),
        lambda: warehouse.origins.upsert(
            conform_to_schema(origins_df, ORIGINS, fill_absent=True)
        ),
    )
    new_postings_df = filter_by_row_positions(cleaned_df, first_rows_df)
    facts_with_lineage_df = warehouse.facts.append_annotated(
        attach_keys(new_postings_df, key_map_df, DIMENSIONS, ["job_id"]),
        *origins_df.columns
    )
    return StarLoad(
        key_map_df.filter("is_new").drop("is_new"),
        facts_with_lineage_df.select(*FACTS.names),
        origins_df,
        facts_with_lineage_df,
    )
