"""Deterministic hash-based keys that need no sequence or coordination."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    octet_length,
    sha1,
    sha2,
    substring,
    translate,
    unhex,
)

# Placeholder that is hashed in place of a null name.
NULL_NAME = "nan"


def uuid5(name: Column, namespace: uuid.UUID = uuid.NAMESPACE_URL) -> Column:
    """Return the version-5 UUID (RFC 4122, section 4.3) of the name's UTF-8 bytes."""
    digest = sha1(concat(lit(namespace.bytes), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        substring(digest, 1, 8),
        substring(digest, 9, 4),
        concat(lit("5"), substring(digest, 14, 3)),
        concat(variant, substring(digest, 18, 3)),
        substring(digest, 21, 12),
    )


def mint_id(name: Column) -> Column:
    """Generate the surrogate key for a new dimension member. A null name also gets a key."""
    return uuid5(coalesce(name, lit(NULL_NAME)))


def fingerprint(*columns: str) -> Column:
    """Return a SHA-256 hash of the string columns, to shuffle in place of their full values.

    Lengths are included in the hash to distinguish null from an empty string and keep column boundaries unambiguous.
    """
    lengths = [coalesce(octet_length(name), lit(-1)).cast("string") for name in columns]
    return unhex(sha2(concat_ws(":", *lengths, lit("="), *columns), 256))
