"""Tokenize documents and split the token ids into chunks."""

import re
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode
from tokenizers import Tokenizer

from starload.llm.tasks import annotate

ID_BYTES = 4
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_BYTES = 64
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
_PROBE_TEXT = "The  QUICK\tfox's Café, über-naïve!!\r\n\nIt costs $12.50; (really?) ends.### ΟΔΟΣ 東京 é \x0b\x0c.\n"


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


class _WordTokenCache(dict):
    """Per-word cache of token ids, for tokenizers that ignore case and whitespace and split on punctuation."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.splitter = tokenizer.pre_tokenizer

    def __missing__(self, raw: bytes) -> bytes:
        word = raw.decode()
        if not (match := _PLAIN_WORD.fullmatch(word)):
            ids = _encode_text(self.tokenizer, word)
        elif (normalized := match[1].lower()) != word:
            ids = self[normalized.encode()] + self[match[2].encode()]
        else:
            parts = (
                [word]
                if word.isascii()
                else [part for part, _ in self.splitter.pre_tokenize_str(word)]
            )
            ids = _pack_ids(
                [token.id for part in parts for token in self.model.tokenize(part)]
            )
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(raw) <= _MAX_CACHED_WORD_BYTES:
            self[raw] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Build a function that encodes text as packed token ids.

    The per-word cache is used only if it matches the uncached output on a probe text.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    uncached = partial(_encode_text, tokenizer)
    cached = _WordTokenCache(tokenizer).encode
    return (
        cached
        if tokenizer.pre_tokenizer is not None
        and cached(_PROBE_TEXT) == uncached(_PROBE_TEXT)
        else uncached
    )


@dataclass
class _TokenChunker:
    definition: str
    max_length: int
    end_id: int

    @cached_property
    def encode(self) -> Callable[[str], bytes]:
        return encoder(self.definition)

    def __call__(self, text: str) -> tuple[list[bytes]]:
        ids = self.encode(text) + _pack_ids([self.end_id])
        chunk_bytes = self.max_length * ID_BYTES
        return (
            [
                ids[start : start + chunk_bytes]
                for start in range(0, len(ids), chunk_bytes)
            ],
        )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize the full `text`, append `end_id`, and split the ids into chunks of at most `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length` and `ids` (packed little-endian uint32).
    Null or empty text yields one chunk containing only `end_id`. Duplicate rows yield duplicate chunks, and
    other columns are dropped. The tokenizer file is read once on the driver and serialized with the tasks.
    """
    chunker = _TokenChunker(Path(tokenizer_path).read_text("utf-8"), max_length, end_id)
    chunked_df = annotate(
        docs.select("doc_id", "text"), chunker, "pieces array<binary>"
    )
    return chunked_df.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )
