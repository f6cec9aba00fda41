"""Run loads against a dataset without modifying it.

A sandbox replays the dataset's deliveries as landed files and exposes its tables as an isolated
warehouse. All output goes to new subdirectories of the cluster's shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from starload.postings.dataset import read_table, table_path
from starload.postings.export import land_export, land_export_versions
from starload.postings.warehouse import Warehouse
from starload.scratch import create_scratch_dir
from starload.sources.json_files import append_json
from starload.sources.parquet_files import ensure_parallelism


class Sandbox:
    """Isolated inputs and outputs for one run over a dataset."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = create_scratch_dir(spark, "sandbox")

    def path(self, name: str) -> str:
        """Return a path under the sandbox root."""
        return f"{self.root}/{name}"

    def read(self, table_name: str) -> DataFrame:
        """Read a table from the dataset."""
        return read_table(self.spark, self.data_dir, table_name)

    def export(self) -> DataFrame:
        """Read the dataset's export rows, partitioned to use all cores."""
        return ensure_parallelism(self.read("posting_export"), "row_id")

    def responses(self) -> DataFrame:
        """Read the dataset's search responses."""
        return self.read("search_responses")

    def warehouse(self, *seed_tables: str) -> Warehouse:
        """Create a warehouse with `seed_tables` populated from the dataset and all other tables empty."""
        warehouse = Warehouse(self.spark, self.path("warehouse"))
        return warehouse.create(
            {name: table_path(self.data_dir, name) for name in seed_tables}
        )

    def land_export(self, landing_dir: str) -> str:
        """Replay the export as gzipped CSV files under `landing_dir` and return their directory."""
        land_export(self.export(), f"{landing_dir}/exports", compressed=True)
        return f"{landing_dir}/exports"

    def land_responses(self, landing_dir: str) -> str:
        """Replay the search responses as gzipped JSON files under `landing_dir` and return their directory."""
        append_json(self.responses(), f"{landing_dir}/feed", compressed=True)
        return f"{landing_dir}/feed"

    def land_versions(self, landing_dir: str) -> DataFrame:
        """Replay each file version as CSV in its own directory.

        Returns the versions with that directory as `location`, which is null for versions with no rows.
        """
        export_df = self.read("posting_export")
        land_export_versions(export_df, f"{landing_dir}/exports")
        location = concat(lit(f"{landing_dir}/exports/version="), "file_id")
        locations_df = (
            export_df.select("file_id").distinct().withColumn("location", location)
        )
        return self.read("landing_files").join(locations_df, "file_id", "left")
