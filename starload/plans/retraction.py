"""Retract withdrawn export files from the star schema, whose loads are otherwise append-only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starload.operators.dedup import first_per_key
from starload.operators.dimensions import attach_keys, resolve_names
from starload.operators.joins import lookup_join
from starload.operators.places import (
    ROW_POSITION_COLUMNS,
    filter_by_row_positions,
    with_row_positions,
)
from starload.operators.sizing import with_join_hint
from starload.plans.daily import load_deliveries
from starload.plans.on_demand import current_versions
from starload.postings.cleaning import normalise
from starload.postings.export import check_export
from starload.postings.sandbox import Sandbox
from starload.postings.schema import DIMENSIONS, FACTS, STAR_TABLES
from starload.postings.staging import is_loadable, validate_export_rows
from starload.postings.star import append_members
from starload.postings.warehouse import Warehouse
from starload.scratch import materialize, materialize_with_metrics


def _first_remaining_rows(
    export: DataFrame, withdrawn: DataFrame, affected: DataFrame
) -> DataFrame:
    """Return the first loadable, non-withdrawn row per affected job. Only ids and row positions are shuffled."""
    indexed = with_row_positions(export)
    remaining = lookup_join(indexed, withdrawn, ["file_id"], "left_anti", ["row_id"])
    loadable = validate_export_rows(
        check_export(remaining, carried=ROW_POSITION_COLUMNS)
    ).filter(is_loadable())
    row_keys = materialize(loadable.select("job_id", "stage_id", *ROW_POSITION_COLUMNS))
    candidates = lookup_join(row_keys, affected, ["job_id"], "left_semi", ["stage_id"])
    return validate_export_rows(
        check_export(
            filter_by_row_positions(
                indexed, first_per_key(candidates, ["job_id"], ["stage_id"])
            )
        )
    )


def retract_files(
    warehouse: Warehouse, export: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    """Rewrite the facts as if the `withdrawn` files (by `file_id`) had never been delivered.

    `export` must hold the delivered rows with the ids they were loaded under. Each fact from a withdrawn file
    is rebuilt from its first remaining row, or deleted if there is none. Returns those facts with their
    `action`, `old_row_id` and `new_row_id`. Withdrawals are persisted and dimension members are kept. Lineage
    is updated last, so the call is idempotent: a retry completes an interrupted run and later calls are no-ops.
    """
    warehouse.require()
    existing = warehouse.withdrawn_files.read()
    withdrawn = existing.union(
        warehouse.withdrawn_files.append(withdrawn.select("file_id").subtract(existing))
    )
    lineage = warehouse.origins.read().selectExpr(
        "job_id", "file_id", "stage_id AS old_row_id"
    )
    withdrawn_lineage = lookup_join(
        lineage, withdrawn, ["file_id"], "left_semi", ["job_id"]
    )
    affected, metrics = materialize_with_metrics(
        withdrawn_lineage.drop("file_id"), facts=count("*")
    )

    replacements = materialize(
        normalise(_first_remaining_rows(export, withdrawn, affected))
    )
    key_map = append_members(
        resolve_names(replacements, warehouse.members()), warehouse
    )
    changes = materialize(
        affected.join(
            attach_keys(replacements, key_map, DIMENSIONS, ["job_id"]), "job_id", "left"
        )
    )
    if metrics["facts"]:
        facts = with_row_positions(warehouse.facts.read())
        unchanged = filter_by_row_positions(
            facts,
            facts.join(with_join_hint(affected), "job_id", "left_semi"),
            "left_anti",
        )
        warehouse.facts.replace(
            unchanged.unionByName(
                changes.filter("stage_id IS NOT NULL").select(*FACTS.names)
            )
        )
        warehouse.origins.upsert(changes)
    action_expr = "if(stage_id IS NULL, 'removed', 'replaced') AS action"
    return changes.selectExpr(
        *FACTS.names, action_expr, "old_row_id", "stage_id AS new_row_id"
    )


def retract_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's export, retract every superseded file version and return the changed facts."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(*STAR_TABLES)
    export = sandbox.export()
    versions = sandbox.read("landing_files")
    load_deliveries(export, None, warehouse)
    return retract_files(
        warehouse,
        export,
        versions.join(current_versions(versions), "file_id", "left_anti"),
    )
