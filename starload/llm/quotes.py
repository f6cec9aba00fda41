"""Separate a message's original text from its `>`-quoted text, and hash the passages of both."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import xxhash

_QUOTE_MARKERS = re.compile(r"(?:[ \t]{0,3}>)*")
_CODE_FENCE = re.compile(r" {0,3}(?:```[^`]*|~~~.*)$")
# Attribution lines that introduce a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"(?:\bwrote|\bwrites|\bschrieb\b.{0,80}|\ba écrit|\bescribió)\s?:\s*$"
)
_SENTENCE_END = re.compile(r"(?<=[.!?])\s|[。！？]")
_WORD = re.compile(r"\w+")


def _split_by_quote_depth(text: str) -> Iterator[tuple[int, list[str]]]:
    """Group consecutive lines by quote depth, dropping attribution lines. Fenced code is treated as unquoted."""
    lines, in_code_block = [], False
    for line in text.split("\n"):
        in_code_block ^= bool(_CODE_FENCE.match(line))
        markers = "" if in_code_block else _QUOTE_MARKERS.match(line)[0]
        depth = markers.count(">")
        if lines and lines[-1][0] < depth:
            prev_index = -2 if len(lines) > 1 and not lines[-1][1].strip() else -1
            if lines[prev_index][0] < depth and _ATTRIBUTION.search(
                lines[prev_index][1]
            ):
                del lines[prev_index:]
        lines.append((depth, line[len(markers) :]))
    return (
        (depth, [line for _, line in group])
        for depth, group in groupby(lines, itemgetter(0))
    )


def own_words(text: str) -> tuple[str]:
    """Return the message with quoted text and surrounding whitespace removed."""
    return (
        "\n".join(
            line
            for depth, lines in _split_by_quote_depth(text)
            if not depth
            for line in lines
        ).strip(),
    )


def passages(text: str) -> tuple[list[tuple[int, int, int]]]:
    """Return the quote depth, hash and length of each distinct normalized line and sentence.

    Case, punctuation and spacing are ignored. Sentences still match after an email client rewraps the lines.
    """
    fingerprints = set()
    for depth, lines in _split_by_quote_depth(text):
        for passage in {*lines, *_SENTENCE_END.split(" ".join(lines))}:
            if normalized := " ".join(
                _WORD.findall(unicodedata.normalize("NFKC", passage).casefold())
            ):
                fingerprints.add(
                    (
                        depth,
                        xxhash.xxh64_intdigest(normalized.encode()) - (1 << 63),
                        len(normalized),
                    )
                )
    return (sorted(fingerprints),)
