"""The warehouse tables that persist between load runs."""

from collections.abc import Mapping
from functools import partial
from typing import Self

from pyspark.sql import SparkSession

from starload.operators.dimensions import Members
from starload.postings import schema
from starload.session import run_in_parallel
from starload.sources.tables import KeyedTable, Table, WorkTable


class Warehouse:
    """The feed document, staging, reject, star schema and load metadata tables under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.documents = KeyedTable(
            spark, f"{root}/posting_documents", schema.DOCUMENTS, ["job_id"]
        )
        self.staged = WorkTable(
            spark, f"{root}/staged_postings", schema.STAGED_WITH_SOURCE
        )
        self.rejects = Table(spark, f"{root}/posting_rejects", schema.REJECTS)
        self.facts = Table(spark, f"{root}/fact_job", schema.FACTS)
        self.dimensions = {
            dimension: Table(
                spark, f"{root}/{dimension.table}", schema.member_schema(dimension)
            )
            for dimension in schema.DIMENSIONS
        }
        self.audit = Table(spark, f"{root}/load_audit", schema.AUDIT)
        self.origins = KeyedTable(
            spark, f"{root}/fact_origins", schema.ORIGINS, ["job_id"]
        )
        self.loaded_files = Table(spark, f"{root}/loaded_files", schema.LOADED_FILES)
        self.applied_responses = Table(
            spark, f"{root}/applied_responses", schema.APPLIED_RESPONSES
        )
        self.withdrawn_files = Table(
            spark, f"{root}/withdrawn_files", schema.WITHDRAWN_FILES
        )

    @property
    def tables(self) -> list[Table]:
        star_tables = [*self.dimensions.values(), self.facts]
        metadata_tables = [
            self.audit,
            self.origins,
            self.loaded_files,
            self.applied_responses,
            self.withdrawn_files,
        ]
        return [
            self.documents,
            self.staged,
            self.rejects,
            *star_tables,
            *metadata_tables,
        ]

    def create(self, existing_paths: Mapping[str, str] | None = None) -> Self:
        """Create any missing tables. Loads never create tables, so an incorrect root fails fast.

        A table starts empty unless `existing_paths` maps its name to existing Parquet data.
        """

        def create_table(table: Table) -> None:
            if existing_paths and table.name in existing_paths and not table.exists():
                table.adopt(existing_paths[table.name])
            table.create()

        run_in_parallel(
            self.spark, *[partial(create_table, table) for table in self.tables]
        )
        return self

    def require(self) -> None:
        """Raise an error if any table is missing."""
        for table in self.tables:
            table.require()

    def members(self) -> Members:
        """Read the current snapshot of each of the four dimension tables."""
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view with the same name."""
        for table in self.tables:
            table.read().createOrReplaceTempView(table.name)
