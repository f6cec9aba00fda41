"""Repair warehouse data issues caused by failed, repeated or insert-only loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starload.functions.ids import mint_id
from starload.functions.text import join_matching_names, recode
from starload.operators.dedup import aggregate_by, count_duplicates
from starload.operators.dimensions import (
    Members,
    distinct_names,
    select_dimension_members,
    stack_members,
)
from starload.operators.joins import lookup_join, lookup_joins
from starload.operators.sizing import with_join_hint
from starload.postings.cleaning import PAY_PERIODS, normalise, replace_null_tokens
from starload.postings.export import select_typed_fields
from starload.postings.sandbox import Sandbox
from starload.postings.schema import (
    DIMENSIONS,
    FACT_KEYS,
    FIELDS,
    REQUIRED_FIELDS,
    STAR_TABLES,
)
from starload.postings.star import append_members
from starload.postings.warehouse import Warehouse
from starload.quality.star import find_orphan_keys
from starload.scratch import materialize
from starload.sources.tables import Table, replace_output


def restore_missing_members(warehouse: Warehouse) -> DataFrame:
    """Append a dimension member for each orphaned foreign key that matches the hash of a staged name."""
    orphan_keys = find_orphan_keys(warehouse.facts.read(), warehouse.members())
    names = distinct_names(
        normalise(replace_null_tokens(warehouse.staged.read())), DIMENSIONS
    )
    candidates = names.withColumn("id", mint_id(col("name")))
    recovered = candidates.join(orphan_keys, ["dimension", "id"]).select(
        "dimension", "id", "name", "facts"
    )
    return append_members(recovered.withColumn("is_new", lit(True)), warehouse).drop(
        "is_new"
    )


def _surviving_ids(members: Members) -> DataFrame:
    """Return each distinct member with its `survivor`, the smallest id for that name in its dimension."""
    distinct_members = stack_members(members).distinct()
    survivors = aggregate_by(
        distinct_members, ["dimension", "name"], F.min("id").alias("survivor")
    )
    return lookup_join(
        distinct_members, survivors, ["dimension", "name"], spread_by=["id"]
    )


def merge_members(warehouse: Warehouse) -> DataFrame:
    """Deduplicate members to the smallest id per name, remap foreign keys and return the changed facts.

    Facts are rewritten first and surviving members are never removed, so an interruption cannot orphan a key.
    """
    members = materialize(_surviving_ids(warehouse.members()))
    duplicates = members.filter("id != survivor")
    key_maps = {
        (d.key,): duplicates.filter(col("dimension") == d.name)
        .select("id", "survivor")
        .toDF(d.key, f"new_{d.key}")
        for d in DIMENSIONS
    }
    facts = lookup_joins(
        warehouse.facts.read(), key_maps, spread_by=["job_id"]
    ).withColumns(
        {
            **{key: coalesce(f"new_{key}", key) for key in FACT_KEYS},
            "keys_changed": sum(
                isnotnull(f"new_{key}").cast("int") for key in FACT_KEYS
            ),
        }
    )
    warehouse.facts.replace(facts)
    for dimension, table in warehouse.dimensions.items():
        table.replace(
            select_dimension_members(members.filter("id = survivor"), dimension)
        )
    return facts.filter("keys_changed > 0").select("job_id", *FACT_KEYS, "keys_changed")


def find_missing_pay(facts: DataFrame, export: DataFrame) -> DataFrame:
    """Backfill null salary and skills from each job's latest non-null export values and return the changed facts."""
    typed_export = select_typed_fields(
        export, "job_id", "salary_type", "salary", "skills"
    )
    pay = struct(recode(col("salary_type"), PAY_PERIODS).alias("period"), "salary")
    latest_values = aggregate_by(
        typed_export,
        ["job_id"],
        max_by(pay, when(isnotnull("salary"), col("row_id"))).alias("pay"),
        max_by("skills", when(isnotnull("skills"), col("row_id"))).alias(
            "offered_skills"
        ),
    )
    pay_filled = isnull("salary") & isnotnull("pay")
    return (
        facts.filter("salary IS NULL OR skills IS NULL")
        .join(latest_values, "job_id")
        .select(
            "job_id",
            when(pay_filled, col("pay.period"))
            .otherwise(col("salary_type"))
            .alias("salary_type"),
            coalesce("salary", "pay.salary").alias("salary"),
            coalesce("skills", "offered_skills").alias("skills"),
            pay_filled.alias("pay_filled"),
            (isnull("skills") & isnotnull("offered_skills")).alias("skills_filled"),
        )
        .filter("pay_filled OR skills_filled")
    )


def fill_missing_pay(fact_table: Table, export: DataFrame) -> DataFrame:
    """Rewrite the fact table with the updates from `find_missing_pay` and return those updates."""
    facts = fact_table.read()
    updates = materialize(find_missing_pay(facts, export))
    columns = ("salary_type", "salary", "skills")
    joined = facts.join(
        with_join_hint(updates).select("job_id", struct(*columns).alias("gain")),
        "job_id",
        "left",
    )
    merged = coalesce("gain", struct(*columns))
    fact_table.replace(joined.withColumns({name: merged[name] for name in columns}))
    return updates


def deduplicate_rejects(rejects: DataFrame) -> DataFrame:
    """Deduplicate rejects, adding each row's `missing` required fields and its occurrence count as `copies`."""
    missing_fields = join_matching_names(
        {name: isnull(name) for name in REQUIRED_FIELDS}
    )
    return count_duplicates(rejects).select(
        *FIELDS, missing_fields.alias("missing"), "copies"
    )


def restore_lost_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a dataset's missing dimension members from its staged rows and return them."""
    return restore_missing_members(
        Sandbox(spark, data_dir).warehouse("staged_postings", *STAR_TABLES)
    )


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a dataset's dimensions by name and return the facts whose keys were remapped."""
    return merge_members(Sandbox(spark, data_dir).warehouse(*STAR_TABLES))


def merge_missing_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing salary and skills from a dataset's export and return the updated facts."""
    sandbox = Sandbox(spark, data_dir)
    return fill_missing_pay(
        sandbox.warehouse("fact_job").facts, sandbox.read("posting_export")
    )


def compact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset's deduplicated rejects and return the resulting table."""
    sandbox = Sandbox(spark, data_dir)
    return replace_output(
        deduplicate_rejects(sandbox.read("posting_rejects")), sandbox.path("compacted")
    )
