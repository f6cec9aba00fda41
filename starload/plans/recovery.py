"""Inject a failure on real tables to show that an interrupted star schema load can be safely restarted."""

from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from starload.operators.conform import union_by_name
from starload.operators.dimensions import Dimension
from starload.plans.stages import run_star_load
from starload.postings.sandbox import Sandbox
from starload.postings.schema import BOARD, COMPANY, STAR_TABLES
from starload.postings.warehouse import Warehouse
from starload.sources.tables import Table


class _InjectedFailure(Exception):
    """Raised to abort a load between two table writes."""


class _FailingTable(Table):
    """A table that raises on append instead of writing."""

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        raise _InjectedFailure


def simulate_partial_load(warehouse: Warehouse, reached: Collection[Dimension]) -> None:
    """Run a load that writes the `reached` dimensions and then fails, as if the other tables were offline."""

    def make_failing(table: Table) -> Table:
        return _FailingTable(table.spark, table.path, table.schema)

    failing = Warehouse(warehouse.spark, warehouse.root)
    failing.dimensions |= {
        d: make_failing(table)
        for d, table in warehouse.dimensions.items()
        if d not in reached
    }
    failing.facts = make_failing(warehouse.facts)
    with suppress(_InjectedFailure):
        run_star_load(failing)


def simulate_restart(
    spark: SparkSession, warehouse_root: str, reached: Collection[Dimension]
) -> DataFrame:
    """Interrupt, restart and rerun a load, and return each table's row count at every step.

    Each run reopens the warehouse, so it relies only on persisted state.
    """

    def open_warehouse() -> Warehouse:
        return Warehouse(spark, warehouse_root)

    def snapshot_tables() -> dict[str, DataFrame]:
        return {
            table.name: table.read()
            for table in open_warehouse().tables
            if table.name in STAR_TABLES
        }

    snapshots = {"rows_before": snapshot_tables()}
    simulate_partial_load(open_warehouse(), reached)
    snapshots["rows_at_stop"] = snapshot_tables()
    for step in ("rows_after", "rows_after_rerun"):
        run_star_load(open_warehouse())
        snapshots[step] = snapshot_tables()

    table_names = spark.range(1).select(
        explode(lit(list(STAR_TABLES))).alias("table_name")
    )
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), lit(step).alias("point"))
        for step, tables in snapshots.items()
        for name, df in tables.items()
    ]
    counts = [count_if(col("point") == step).alias(step) for step in snapshots]
    return union_by_name(*tagged_dfs, table_names).groupBy("table_name").agg(*counts)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart on a dataset, failing after the company and board dimensions are written."""
    warehouse = Sandbox(spark, data_dir).warehouse("staged_postings", *STAR_TABLES)
    return simulate_restart(spark, warehouse.root, reached=(COMPANY, BOARD))
