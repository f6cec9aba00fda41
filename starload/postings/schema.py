"""Column names and schemas of the job postings tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starload.operators.dimensions import Dimension

# Posting fields, in staging table column order.
FIELDS = (
    "job_id",
    "title",
    "company_name",
    "location",
    "via",
    "description",
    "extensions",
    "posted_at",
    "schedule_type",
    "wfh",
    "timestamp",
    "salary_type",
    "salary",
    "skills",
)
REQUIRED_FIELDS = FIELDS[:5]
DETAIL_FIELDS = ("title", *FIELDS[5:])

# Source CSV columns, in file order. `raw_X` maps to the field X.
EXPORT_COLUMNS = (
    "unnamed_0",
    "index",
    "raw_title",
    "raw_company_name",
    "raw_location",
    "raw_via",
    "raw_description",
    "raw_extensions",
    "raw_job_id",
    "thumbnail",
    "raw_posted_at",
    "raw_schedule_type",
    "raw_wfh",
    "salary",
    "search_term",
    "raw_timestamp",
    "search_location",
    "commute_time",
    "salary_pay",
    "raw_salary_type",
    "salary_avg",
    "salary_min",
    "salary_max",
    "salary_hourly",
    "salary_yearly",
    "raw_salary",
    "raw_skills",
)
# An export row's position in delivery order, and its source file version.
DELIVERY_IDS = ("row_id", "file_id")

COMPANY = Dimension("company", "company_name")
BOARD = Dimension("via", "via")
CITY = Dimension("city", "city")
STATE = Dimension("state", "state")
DIMENSIONS = (COMPANY, BOARD, CITY, STATE)
FACT_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), "fact_job")
STORED_TABLES = (
    "posting_documents",
    "staged_postings",
    "posting_rejects",
    *STAR_TABLES,
)


def _build_schema(*columns: str, **column_types: DataType) -> StructType:
    """Build a schema of nullable columns, defaulting to string unless a type is given."""
    return StructType(
        [StructField(name, column_types.get(name, StringType())) for name in columns]
    )


_FIELD_TYPES = {"timestamp": TimestampType(), "salary": DoubleType()}
TEXT_FIELDS = tuple(name for name in FIELDS if name not in _FIELD_TYPES)

EXPORT = _build_schema(
    *DELIVERY_IDS, *EXPORT_COLUMNS, row_id=LongType(), file_id=LongType()
)
FILE_VERSIONS = _build_schema(
    "file_id",
    "path",
    "updated_at",
    "size_bytes",
    file_id=LongType(),
    updated_at=TimestampType(),
    size_bytes=LongType(),
)
RESPONSES = _build_schema(
    "response_id",
    "fetched_at",
    "body",
    response_id=LongType(),
    fetched_at=TimestampType(),
)
DOCUMENTS = _build_schema("job_id", "seen_at", "doc", seen_at=TimestampType())
REJECTS = _build_schema(*FIELDS)
FACTS = _build_schema("job_id", *FACT_KEYS, *DETAIL_FIELDS, **_FIELD_TYPES)
AUDIT = _build_schema(
    "run_at", "stage", "row_count", run_at=TimestampType(), row_count=LongType()
)
STAGED = _build_schema("stage_id", *FIELDS, stage_id=LongType(), **_FIELD_TYPES)

# Staged rows with lineage columns. Export rows use their row_id as stage_id. Feed rows have a
# null stage_id, so they sort first, ordered by the document key in source_ref.
STAGED_WITH_SOURCE = _build_schema(
    "source",
    "source_ref",
    "file_id",
    "stage_id",
    *FIELDS,
    file_id=LongType(),
    stage_id=LongType(),
    **_FIELD_TYPES,
)
STAGED_ORDER = ("stage_id", "source_ref")

# Load state: the source row of each fact, and the files that have been loaded, applied or withdrawn.
ORIGINS = _build_schema(
    "job_id", "source", "file_id", "stage_id", file_id=LongType(), stage_id=LongType()
)
FILE_COUNTS = ("records", "staged_rows", "new_facts")
LOADED_FILES = _build_schema(
    "checked_at",
    "path",
    "updated_at",
    "file_id",
    "kind",
    *FILE_COUNTS,
    checked_at=TimestampType(),
    updated_at=TimestampType(),
    **dict.fromkeys(("file_id", *FILE_COUNTS), LongType()),
)
APPLIED_RESPONSES = _build_schema("path", "updated_at", updated_at=TimestampType())
WITHDRAWN_FILES = _build_schema("file_id", file_id=LongType())


def member_schema(dimension: Dimension) -> StructType:
    """Return the schema of a dimension table."""
    return _build_schema("id", dimension.attribute)
