"""Strict, type-aware access to schemaless JSON documents using Spark's variant type.

A variant preserves distinctions that a struct would lose: a missing field is SQL null, whereas an
explicit JSON null is a value, and `"1"` is not `1`.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one well-formed JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    validated = F.filter(
        array(try_parse_json(wrapped)),
        lambda parsed: try_variant_get(parsed, "$[1]", "bigint") == sentinel,
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def get_field(value: Column, *path: str) -> Column:
    """Return the field at a case-sensitive path, or null if any level is missing."""
    return try_variant_get(value, ".".join(("$", *path)), "variant")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def as_strings(value: Column) -> Column:
    """Convert a JSON array to an array of strings. Non-string elements become null."""
    return transform(as_array(value), as_string)


def as_fields(value: Column) -> Column:
    """Return a JSON object's top-level fields as a map, or an empty map for any other type."""
    map_type = "map<string,variant>"
    return coalesce(try_variant_get(value, "$", map_type), create_map().cast(map_type))


def json_type(value: Column) -> Column:
    """Return the JSON type name: `string`, `number`, `boolean`, `array`, `object` or `null`."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(is_object(value), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(is_variant_null(value), "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )
