"""Word counting and shingling. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

SHINGLE_SEED = 42


def word_count(text_col: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def sliding_windows(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    """Iterate over all windows of `width` consecutive words, in order."""
    return zip(*(islice(words, offset, None) for offset in range(width)), strict=False)


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined shingle of `width` words.

    Only ASCII letters are lowercased. Text with fewer than `width` words forms a single shingle.
    """
    words = text.encode().lower().split()
    shingles = map(b" ".join, sliding_windows(words, min(width, len(words))))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
