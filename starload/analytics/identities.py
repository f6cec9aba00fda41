"""Entity resolution for reposts, employer aliases and job board names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
    struct,
    when,
)

from starload.functions.ids import fingerprint, mint_id
from starload.operators.components import link_nodes, with_component
from starload.operators.dedup import aggregate_by
from starload.operators.joins import lookup_join
from starload.operators.validate import any_of
from starload.postings.cleaning import (
    normalise_member_name,
    without_via,
    without_via_prefix,
)
from starload.postings.dataset import read_table
from starload.postings.export import select_clean_fields
from starload.scratch import materialize

_LEGAL_SUFFIX_PATTERN = r",? (?:inc|llc)\.?\z"


def _match_key(*columns: str) -> Column:
    """Hash the columns into a match key, or return null if any of them is null or empty."""
    return when(~any_of(col(name) == "" for name in columns), fingerprint(*columns))


def group_reposts(facts: DataFrame) -> DataFrame:
    """Group facts into repost families: connected components linked by description or by title and location.

    Only facts with the same employer are linked. Facts with the same title and location are collapsed
    into one node first, so only shared descriptions are needed as edges.
    """
    match_keys = facts.select(
        "job_id",
        _match_key("company_id", "title", "city_id", "state_id").alias("vacancy"),
        _match_key("company_id", "description").alias("link"),
    )
    node = coalesce("vacancy", "link", fingerprint("job_id"))
    nodes = materialize(match_keys.select("job_id", node.alias("node"), "link"))
    members = with_component(nodes.drop("link"), "node", link_nodes(nodes))
    families = aggregate_by(
        members,
        ["component"],
        F.min("job_id").alias("family_id"),
        count("*").alias("family_size"),
    )
    families_with_reposts = materialize(families.filter("family_size > 1"))
    return lookup_join(
        members, families_with_reposts, ["component"], spread_by=["job_id"]
    ).select(
        "job_id",
        coalesce("family_id", "job_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def group_aliases(export: DataFrame) -> DataFrame:
    """Group employer aliases, using the most frequent name in each group as the canonical name.

    Names are linked if they differ only by an `inc` or `llc` suffix, or share a posting id.
    """
    name = normalise_member_name(col("company_name")).alias("node")
    name_job_counts = materialize(
        select_clean_fields(export, "job_id", "company_name")
        .groupBy(name, "job_id")
        .count()
    )
    names = materialize(
        name_job_counts.dropna(subset=["node"])
        .groupBy("node")
        .agg(F.sum("count").alias("row_count"))
    )
    name_links = names.select(
        "node", concat(lit("base:"), regexp_replace("node", _LEGAL_SUFFIX_PATTERN, ""))
    )
    id_links = name_job_counts.select("node", concat(lit("id:"), "job_id"))
    members = with_component(
        names, "node", link_nodes(name_links.union(id_links).toDF("node", "link"))
    )
    groups = aggregate_by(
        members,
        ["component"],
        min_by("node", struct(-col("row_count"), "node")).alias("canonical_name"),
        count("*").alias("group_size"),
    )
    return lookup_join(members, groups, ["component"], spread_by=["node"]).selectExpr(
        "node AS company_name", "canonical_name", "group_size", "row_count"
    )


def board_key_changes(staged: DataFrame) -> DataFrame:
    """Map current board names and ids to the values they would have if cleaning removed only a leading `via`."""
    return (
        staged.filter(isnotnull("via"))
        .groupBy(
            normalise_member_name(without_via(col("via"))).alias("old_name"),
            normalise_member_name(without_via_prefix(col("via"))).alias("new_name"),
        )
        .agg(count("*").alias("staged_rows"))
        .select(
            mint_id(col("old_name")).alias("old_id"),
            mint_id(col("new_name")).alias("new_id"),
            "*",
        )
    )


def repost_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a dataset's facts into reposts of the same vacancy."""
    return group_reposts(read_table(spark, data_dir, "fact_job"))


def employer_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the employer names in a dataset's export that refer to the same company."""
    return group_aliases(read_table(spark, data_dir, "posting_export"))


def rekey_boards_prefix_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map a dataset's board ids to the ids produced by prefix-only cleaning."""
    return board_key_changes(read_table(spark, data_dir, "staged_postings"))
