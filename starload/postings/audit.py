"""Audit row counts for each stage of a load, computed from the data the load wrote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from starload.functions.ids import fingerprint
from starload.operators.conform import union_by_name
from starload.operators.sizing import with_join_hint
from starload.postings.schema import DIMENSIONS, TEXT_FIELDS
from starload.postings.star import StarLoad
from starload.sources.splits import Split

AUDIT_STAGES = (
    "export_read",
    "export_valid",
    "export_rejected",
    "feed_postings",
    "documents",
    "staged",
    "cleaned",
    "unseen",
    *(f"new_{dimension.name}" for dimension in DIMENSIONS),
    "new_facts",
)


def _count_by_stage(
    df: DataFrame, conditions: dict[str, str], row_count: str = "1"
) -> DataFrame:
    """Return one column per stage, holding `row_count` where the stage's SQL condition is true and 0 otherwise."""
    return df.selectExpr(
        *[
            f"if({condition}, {row_count}, 0) AS {stage}"
            for stage, condition in conditions.items()
        ]
    )


def count_stages(
    postings: DataFrame | None, staged: Split, load_result: StarLoad
) -> DataFrame:
    """Return one `(stage, row_count)` row per audit stage."""
    validation_conditions = {
        "export_read": "source = 'export'",
        "export_valid": "source = 'export' AND problem IS DISTINCT FROM 'incomplete'",
        "export_rejected": "source = 'export' AND problem = 'incomplete'",
        "documents": "source = 'feed' AND problem IS DISTINCT FROM 'keyless'",
        "staged": "problem IS NULL",
    }
    # A job id counts as unseen if and only if this run loaded it.
    loaded_ids = with_join_hint(load_result.origins).select(
        "job_id", lit(True).alias("just_loaded")
    )
    distinct_rows = staged.kept.select(
        "job_id", "timestamp", "salary", fingerprint(*TEXT_FIELDS)
    ).distinct()
    counts_by_id = (
        distinct_rows.groupBy("job_id").count().join(loaded_ids, "job_id", "left")
    )
    stage_counts = [
        _count_by_stage(union_by_name(*staged), validation_conditions),
        _count_by_stage(
            counts_by_id, {"cleaned": "true", "unseen": "just_loaded"}, "count"
        ),
        _count_by_stage(
            load_result.members,
            {f"new_{d.name}": f"dimension = '{d.name}'" for d in DIMENSIONS},
        ),
        _count_by_stage(
            load_result.facts, {"new_facts": "true", "feed_postings": "false"}
        ),
    ]
    if postings is not None:
        stage_counts.append(_count_by_stage(postings, {"feed_postings": "true"}))
    totals = union_by_name(*stage_counts).agg(
        *[zeroifnull(F.sum(stage)).alias(stage) for stage in AUDIT_STAGES]
    )
    return totals.unpivot([], list(AUDIT_STAGES), "stage", "row_count")
