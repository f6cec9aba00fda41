"""The stages of the daily load as standalone jobs that can be rerun or inspected individually."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.operators.conform import union_by_name
from starload.operators.dimensions import select_dimension_members, resolve_names
from starload.operators.documents import count_outcomes
from starload.operators.joins import lookup_join
from starload.operators.validate import any_null
from starload.postings import feed, staging
from starload.postings.cleaning import (
    clean,
    normalise_member_name,
    normalise,
    replace_null_tokens,
)
from starload.postings.dataset import read_table, read_tables
from starload.postings.export import (
    check_export,
    is_valid,
    read_export,
    select_clean_fields,
)
from starload.postings.sandbox import Sandbox
from starload.postings.schema import COMPANY, FIELDS, REQUIRED_FIELDS, STAR_TABLES
from starload.postings.star import StarLoad, find_new_postings, load_members, load_star
from starload.postings.warehouse import Warehouse
from starload.scratch import cached, materialize, temporary_folder
from starload.session import run_in_parallel
from starload.sources import files
from starload.sources.json_files import append_json
from starload.sources.tables import Table, replace_output


def run_validation(
    spark: SparkSession, export_path: str, valid_path: str, rejected_path: str
) -> DataFrame:
    """Validate CSV files, overwrite the valid and rejected outputs, and read back their union."""
    validated = check_export(read_export(spark, export_path))
    valid_df, rejected_df = (
        Table(spark, valid_path, validated.schema)
        .create()
        .replace_where(validated, is_valid())
    )
    return valid_df.union(replace_output(rejected_df, rejected_path))


def land_responses(responses: DataFrame, landing_path: str) -> DataFrame:
    """Append the responses not yet in the landing folder and return all responses stored there.

    Each body is stored as a JSON string, so it is preserved verbatim even if it is malformed.
    """
    spark = responses.sparkSession
    if files.glob(spark, landing_path):
        responses = responses.join(
            feed.read_responses(spark, landing_path), "response_id", "left_anti"
        )
    append_json(responses, landing_path)
    return feed.read_responses(spark, landing_path)


def run_feed_upsert(responses_path: str, warehouse: Warehouse) -> None:
    """Upsert landed responses into the documents table and write postings without a key to the reject table."""
    postings = feed.explode_postings(
        feed.read_responses(warehouse.spark, responses_path)
    )
    with cached(postings):
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.documents.upsert(
                feed.changed_documents(warehouse.documents.read(), postings)
            ),
            lambda: staging.store_rejects(
                warehouse.rejects,
                staging.feed_to_staged_text(feed.flatten_keyless(postings)),
            ),
        )


def run_staging(export: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the staging table from the stored documents and the export, and return it."""
    feed_df = staging.validate_feed_rows(feed.flatten(warehouse.documents.read()))
    validated = union_by_name(
        feed_df, staging.validate_export_rows(check_export(export))
    )
    staged, rejected = warehouse.staged.replace_where(validated, staging.is_loadable())
    staging.store_rejects(warehouse.rejects, staging.as_rejects(rejected))
    return staged


def run_text_staging(
    export: DataFrame, warehouse: Warehouse, output_path: str
) -> DataFrame:
    """Overwrite an untyped staging table with the complete documents and valid export rows, and return it."""
    feed_df = staging.feed_to_staged_text(feed.flatten(warehouse.documents.read()))
    df = union_by_name(
        feed_df,
        staging.export_to_staged_text(check_export(export).filter(is_valid())).drop(
            "status"
        ),
    )
    output = Table(warehouse.spark, output_path, df.schema).create()
    staged, incomplete = output.replace_where(
        df, (col("source") == "export") | ~any_null(REQUIRED_FIELDS)
    )
    staging.store_rejects(warehouse.rejects, incomplete)
    return staged


def run_member_load(warehouse: Warehouse) -> DataFrame:
    """Append and return the dimension members required by new staged postings, without loading facts."""
    cleaned = normalise(replace_null_tokens(warehouse.staged.read()))
    lineage, _ = find_new_postings(cleaned, warehouse)
    return (
        load_members(cleaned, lineage.select("job_id"), warehouse)
        .filter("is_new")
        .drop("is_new")
    )


def run_star_load(warehouse: Warehouse) -> StarLoad:
    """Load the current contents of the staging table into the star schema."""
    return load_star(normalise(replace_null_tokens(warehouse.staged.read())), warehouse)


def validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a dataset's export from CSV files and return every row with its status."""
    sandbox = Sandbox(spark, data_dir)
    output_paths = sandbox.path("valid"), sandbox.path("rejected")
    with temporary_folder(spark, "landing") as landing:
        return run_validation(spark, sandbox.land_export(landing), *output_paths).drop(
            "file_id"
        )


def land_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset's responses to the landing folder and read them back with their posting counts."""
    sandbox = Sandbox(spark, data_dir)
    return feed.describe_responses(
        land_responses(sandbox.responses(), sandbox.path("feed"))
    )


def explode_feed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode a dataset's responses into one typed row per posting."""
    postings = feed.explode_postings(read_table(spark, data_dir, "search_responses"))
    declared_columns = map(feed.declared_field, feed.DECLARED_FIELDS)
    return postings.select(
        "response_id", "pos", "fetched_at", "job_id", *declared_columns
    )


def upsert_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a dataset's responses into its documents table and return the stored documents."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse("posting_documents")
    with temporary_folder(spark, "landing") as landing:
        run_feed_upsert(sandbox.land_responses(landing), warehouse)
    return feed.describe_documents(warehouse.documents.read())


def count_upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that upserting a dataset's responses would insert, update or leave unchanged."""
    documents, responses = read_tables(
        spark, data_dir, "posting_documents", "search_responses"
    )
    postings = feed.explode_postings(responses)
    with cached(postings):
        return materialize(
            count_outcomes(documents, feed.merge_postings(documents, postings))
        )


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten a dataset's stored documents into posting rows."""
    return feed.flatten(read_table(spark, data_dir, "posting_documents"))


def stage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset's complete documents and valid export rows to one untyped table and return it."""
    sandbox = Sandbox(spark, data_dir)
    staged = run_text_staging(
        sandbox.export(), sandbox.warehouse("posting_documents"), sandbox.path("text")
    )
    return staged.select("source", "source_ref", *FIELDS)


def load_staged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a dataset's staging table with typed rows from both sources and return it."""
    sandbox = Sandbox(spark, data_dir)
    staged = run_staging(
        sandbox.export(), sandbox.warehouse("posting_documents", "staged_postings")
    )
    return staged.select("source", "source_ref", *FIELDS)


def append_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a dataset's incomplete export rows to its reject table and return the table."""
    sandbox = Sandbox(spark, data_dir)
    rejects = sandbox.warehouse("posting_rejects").rejects
    staging.store_rejects(
        rejects, check_export(sandbox.read("posting_export")).filter(~is_valid())
    )
    return rejects.read()


def clean_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate a dataset's staged rows, then write and return them."""
    sandbox = Sandbox(spark, data_dir)
    return replace_output(
        clean(sandbox.read("staged_postings")), sandbox.path("cleaned")
    )


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new names in a dataset's staged rows to its dimensions and return the new members."""
    return run_member_load(
        Sandbox(spark, data_dir).warehouse("staged_postings", *STAR_TABLES)
    )


def load_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's staged rows into its star schema and return the appended facts."""
    return run_star_load(
        Sandbox(spark, data_dir).warehouse("staged_postings", *STAR_TABLES)
    ).facts


def resolve_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the company surrogate key for each export row in a dataset and write the new companies."""
    sandbox = Sandbox(spark, data_dir)
    df = select_clean_fields(sandbox.read("posting_export"), "company_name").select(
        "row_id", normalise_member_name(col("company_name")).alias("company_name")
    )
    key_map = materialize(resolve_names(df, {COMPANY: sandbox.read(COMPANY.table)}))
    replace_output(
        select_dimension_members(key_map.filter("is_new"), COMPANY),
        sandbox.path("new_companies"),
    )
    company_keys = key_map.selectExpr(
        "name AS company_name", "id AS company_id", "is_new"
    )
    return lookup_join(df, company_keys, ["company_name"], spread_by=["row_id"])
