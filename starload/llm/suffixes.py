"""Suffix arrays over token streams, for finding substrings duplicated across pages."""

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, prefix_length = len(tokens), 1
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = tokens
    ranks = np.zeros(size + 1, np.int64)
    while len(tied):
        sort_order = np.argsort(keys)
        starts = suffix_array[tied[sort_order]]
        keys = keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied], ranks[starts] = (
            starts,
            np.maximum.accumulate(tied * is_group_start) + 1,
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = (
            ranks[starts] * (size + 1) + ranks[np.minimum(starts + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def find_shared_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset and the distinct page count for each `length`-token substring on multiple pages.

    A longer duplicate is a run of these substrings, so together they cover every duplicate of at least that length.
    Each page must end with a unique sentinel token, which prevents matches from crossing page boundaries.
    """
    suffix_array = build_suffix_array(tokens)
    matches = np.arange(1, len(suffix_array))
    for offset in range(length):
        matches = matches[
            tokens[suffix_array[matches] + offset]
            == tokens[suffix_array[matches - 1] + offset]
        ]

    # Adjacent suffixes with a long enough common prefix form one suffix array interval per repeated substring.
    indices = np.union1d(matches - 1, matches)
    is_interval_start = ~np.isin(indices, matches)
    starts = suffix_array[indices]
    interval_page_keys = np.unique(
        (is_interval_start.cumsum() - 1) * len(tokens) + page_ids[starts]
    )
    page_counts = np.bincount(interval_page_keys // len(tokens))
    return starts[is_interval_start][page_counts > 1], page_counts[page_counts > 1]
