"""Main text extraction for web pages, using a suffix array over each host's pages.

The token streams of a host's pages are concatenated, and blocks covered by long substrings that occur on
several distinct pages are marked as boilerplate. Repetition alone would miss one-off ads and comments, and
would remove an article that a host publishes twice. Markup that identifies page chrome or the article
therefore takes precedence, and article content is removed only if it appears on nearly all of the host's pages.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starload.llm.markup import IN_ARTICLE, IN_FURNITURE, UNMARKED, Block, parse_blocks
from starload.llm.sorted_numbers import pack_sorted, unpack_sorted
from starload.llm.suffixes import find_shared_substrings
from starload.llm.tasks import annotate
from starload.operators.joins import lookup_join
from starload.scratch import materialize

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_PROSE_TAGS = ("p", "h1", "h2", "h3")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A block's spread is the number of pages it appears on (1 if unique), or this value if it is part of the template.
_MAX_SPREAD = (1 << 32) - 1
# Sentinel hash treated as present on every page, so a host's page count is aggregated along with its repeats.
_ANY_PAGE = 0
_COUNTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "crowd": pa.binary(),
        "counts": pa.binary(),
    }
)
_SLOTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "taken": pa.binary(),
    }
)
# Hash slots per byte of a host's HTML, enough for most substrings to avoid collisions. Does not affect results.
_SLOTS_PER_BYTE = 2
# Every shard emits a row per bucket, so a host only exceeds this many buckets if its size in bytes requires it.
_FEW_BUCKETS = 64
# Pages sampled per shard to detect content whose duplicates would overflow a shard. Does not affect results.
_SAMPLED_PER_SHARD = 8


@dataclass(frozen=True)
class RepeatRules:
    """Thresholds for classifying a repeated sequence of `min_tokens` words and tags as boilerplate.

    Outside the article, it must occur on `margin_pages` of the host's distinct pages, regardless of host size.
    Inside the article, it must reach both `template_share` and `template_pages`.
    """

    min_tokens: int = 6
    margin_pages: int = 2
    template_share: float = 0.8
    template_pages: int = 6


def _content_hash(blocks: list[Block]) -> bytes:
    """Hash a page's text, excluding page chrome. Pages with the same hash are duplicates."""
    return xxhash.xxh128_digest(
        "\n".join(
            block.text for block in blocks if block.standing != IN_FURNITURE
        ).encode()
    )


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(False)


class _TokenStream:
    """Concatenated page tokens. Each block is wrapped in tag tokens, and each page ends with a unique terminator."""

    def __init__(self, pages: Sequence[list[Block]], width: int):
        runs = []
        for page_index, blocks in enumerate(pages):
            # Block text contains no newlines, so words cannot collide with tag or terminator tokens.
            runs += [
                *(f"\n{block.tag} {block.text} \n/" for block in blocks),
                f"\n\n{page_index}",
            ]
        run_tokens = pc.split_pattern(pa.array(runs, pa.large_binary()), " ")
        encoded = run_tokens.flatten().dictionary_encode()
        self.pages = pages
        self.width = width
        self.runs_per_page = [len(blocks) + 1 for blocks in pages]
        self.tokens = encoded.indices.to_numpy()
        self.run_lengths = run_tokens.value_lengths().to_numpy()
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )[self.tokens]
        shifted_hashes = (np.roll(hashes, -offset) for offset in range(width))
        self.substring_hashes = reduce(
            lambda acc, x: acc * _HASH_MULTIPLIER ^ x, shifted_hashes
        ).view(np.int64)

    def hashes(self) -> np.ndarray:
        """Return the hashes of all substrings that do not cross a page boundary, plus `_ANY_PAGE`."""
        page_ends = self.run_lengths.cumsum()[np.cumsum(self.runs_per_page) - 1] - 1
        within_page = np.ones(len(self.tokens), bool)
        within_page[np.maximum(page_ends[:, None] - np.arange(self.width), 0)] = False
        return np.append(self.substring_hashes[within_page], _ANY_PAGE)

    def substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct `hashes` and the number of distinct pages containing each."""
        ids_by_hash = {}
        content_ids = np.repeat(
            [
                ids_by_hash.setdefault(_content_hash(page), len(ids_by_hash))
                for page in self.pages
            ],
            self.runs_per_page,
        )
        starts, counts = find_shared_substrings(
            self.tokens, np.repeat(content_ids, self.run_lengths), self.width
        )
        hashes = _dedupe_sorted(self.hashes())
        page_counts = np.ones(len(hashes), np.int64)
        page_counts[
            hashes.searchsorted(np.append(self.substring_hashes[starts], _ANY_PAGE))
        ] = np.append(counts, len(ids_by_hash))
        return hashes, page_counts

    def spreads(self, repeats: pa.Table) -> list[list[int]]:
        """Return, per page and block, the highest `spread` at which `repeats` cover at least half of its words."""
        substring_spreads = (
            repeats["spread"]
            .take(pc.index_in(self.substring_hashes, repeats["repeat"]))
            .fill_null(1)
            .to_numpy()
        )
        token_spreads = reduce(
            np.maximum,
            (np.roll(substring_spreads, offset) for offset in range(self.width)),
        )
        run_ends = self.run_lengths.cumsum()
        token_spreads[run_ends - self.run_lengths], token_spreads[run_ends - 1] = (
            0,
            _MAX_SPREAD,
        )
        sorted_by_run = np.sort(
            np.repeat(np.arange(len(run_ends)), self.run_lengths) << 32 | token_spreads
        )
        medians = sorted_by_run[run_ends - (self.run_lengths + 1) // 2] & _MAX_SPREAD
        return [
            spreads[:-1].tolist()
            for spreads in np.split(medians, np.cumsum(self.runs_per_page)[:-1])
        ]


def _article(scored_blocks: list[tuple[Block, int]]) -> list[tuple[Block, int]]:
    """Select a page's article blocks by markup, falling back to the top-scoring container plus all unique prose."""
    standing = max([UNMARKED, *(block.standing for block, _ in scored_blocks)])
    scored_blocks = [
        (block, spread) for block, spread in scored_blocks if block.standing == standing
    ]
    if standing == IN_ARTICLE or not scored_blocks:
        return scored_blocks
    container_scores = Counter()
    for block, spread in scored_blocks:
        container_scores[block.container] += (
            0 if block.mostly_links else len(block.text) / spread**0.25
        )
    body = max(container_scores, key=container_scores.get)
    _, body_spread = max(
        (len(block.text), spread)
        for block, spread in scored_blocks
        if block.container == body
    )

    def is_article_block(block: Block, spread: int) -> bool:
        if block.container == body:
            return not block.mostly_links or block.tag in _PROSE_TAGS
        return not block.mostly_links and spread in (1, body_spread)

    return [pair for pair in scored_blocks if is_article_block(*pair)]


def _score_blocks(
    packed: pa.Array, repeats: pa.Table, rules: RepeatRules
) -> list[list[tuple[Block, int]]]:
    """Unpack pages and pair each block with its spread, computed from the shard's `repeats`."""
    stream = _TokenStream(_unpack_pages(packed), rules.min_tokens)
    spreads = stream.spreads(_compute_spreads(repeats["counts"].drop_null(), rules))
    return [
        list(zip(*page, strict=True))
        for page in zip(stream.pages, spreads, strict=True)
    ]


def _extract_page_texts(
    pages: list[list[tuple[Block, int]]], is_versioned: bool
) -> list[dict]:
    """Return each page's main text, its length and the number of removed characters repeated across the host."""

    def count_repeated_chars(scored_blocks: list[tuple[Block, int]]) -> int:
        return sum(len(block.text) for block, spread in scored_blocks if spread > 1)

    results = []
    for page in pages:
        main_blocks = [
            (block, spread)
            for block, spread in _article(page)
            if is_versioned or spread != _MAX_SPREAD
        ]
        text = "\n".join(block.text for block, _ in main_blocks)
        n_removed = count_repeated_chars(page) - count_repeated_chars(main_blocks)
        results.append(
            {"text": text, "n_chars": len(text), "n_repeated_chars": n_removed}
        )
    return results


def _pack_page(html: str) -> tuple[bytes, bytes]:
    blocks = parse_blocks(html)
    return zstandard.compress(
        json.dumps(blocks, ensure_ascii=False).encode(), 1
    ), _content_hash(blocks)


def _unpack_pages(packed: pa.Array) -> list[list[Block]]:
    return [
        [Block(*fields) for fields in json.loads(zstandard.decompress(page))]
        for page in packed.to_pylist()
    ]


def _shard_by_host(pages: DataFrame, shard_pages: int, shard_bytes: int) -> DataFrame:
    """Parse pages into packed `blocks` and repartition them by `host` and `shard`.

    Duplicates go to the same shard unless they would overflow it. Such skewed content is salted across all
    shards, with its content hash stored in `crowd` so that it is still counted once. The `shards`, `slots`
    and `buckets` columns hold the host's number of shards, substring hash slots and aggregation buckets.
    """

    def parse_pages(df: DataFrame) -> DataFrame:
        return annotate(
            df, _pack_page, "blocks binary, content binary", text="html"
        ).drop("html")

    host = coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias(
        "host"
    )
    with_host = pages.select("page_id", "url", "html", host)
    html_bytes = zeroifnull(F.sum(octet_length("html")))
    n_shards = ceil(greatest(count("*") / shard_pages, html_bytes / shard_bytes))
    n_buckets = least(
        n_shards, greatest(lit(_FEW_BUCKETS), ceil(html_bytes / shard_bytes))
    )
    sizes = {
        "shards": n_shards,
        "buckets": n_buckets,
        "slots": html_bytes * _SLOTS_PER_BYTE + 1,
    }
    host_stats = with_host.groupBy("host").agg(
        count("*").alias("rows"), *(sizes[name].alias(name) for name in sizes)
    )
    large_hosts = host_stats.where("shards > 1")
    with_sizes = lookup_join(
        with_host, large_hosts, ["host"], spread_by=["page_id", "url"]
    ).fillna(1, list(sizes))
    sample = with_sizes.where(
        pmod(xxhash64("page_id", "url", "html"), "rows")
        < col("shards") * _SAMPLED_PER_SHARD
    )
    duplicates = (
        parse_pages(sample).groupBy("host", "content").count().where("count > 1")
    )
    skewed_keys = materialize(
        duplicates.select("host", "content", col("content").alias("crowd"))
    )
    flagged = lookup_join(
        parse_pages(with_sizes),
        skewed_keys,
        ["host", "content"],
        spread_by=["page_id", "url"],
    )
    shard_hash = when(isnull("crowd"), xxhash64("content")).otherwise(
        xxhash64("page_id", "url", "blocks")
    )
    return (
        flagged.withColumn("shard", pmod(shard_hash, "shards"))
        .drop("rows", "content")
        .repartition("host", "shard")
    )


def _pack_counts(hashes: np.ndarray, page_counts: np.ndarray) -> bytes:
    """Pack delta-encoded sorted hashes and their page counts, byte-shuffled for better compression."""
    values = np.append(np.diff(hashes, prepend=0), page_counts).astype("<i8")
    return zstandard.compress(
        values.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes(), 1
    )


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        2, 8, -1
    )
    deltas, page_counts = np.frombuffer(
        byte_planes.transpose(0, 2, 1).tobytes(), "<i8"
    ).reshape(2, -1)
    return deltas.cumsum(), page_counts


def _partition_counts(
    hashes: np.ndarray, page_counts: np.ndarray, partition_ids: np.ndarray
) -> list[tuple[int, bytes]]:
    """Group counts by partition and return `(partition ID, packed counts)` pairs."""
    order = np.argsort(partition_ids, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(partition_ids[order])) + 1)
    return [
        (int(partition_ids[part[0]]), _pack_counts(hashes[part], page_counts[part]))
        for part in parts
        if len(part)
    ]


def _iter_token_streams(
    shard: pa.Table, rules: RepeatRules
) -> Iterator[tuple[bytes | None, _TokenStream]]:
    """Yield each skewed key (`crowd`) in a shard with its token stream. All other pages share the key None."""
    groups = shard.group_by("crowd", use_threads=False).aggregate(
        [("blocks", "distinct")]
    )
    for skewed_key, packed in zip(
        groups["crowd"].to_pylist(), groups["blocks_distinct"], strict=True
    ):
        yield skewed_key, _TokenStream(_unpack_pages(packed.values), rules.min_tokens)


def _find_shared_slots(shards: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return, per `host` and `shard`, the packed slots (`taken`) shared with another of the host's token streams.

    A substring's slot is its hash modulo the slot count, which packs much smaller than the full hash. Equal
    substrings map to the same slot, so a substring in an unshared slot cannot occur in the host's other streams.
    """

    def emit_slots(table: pa.Table) -> pa.Table:
        (group_key,), rows = table.select(["host", "shard"])[:1].to_pylist(), []
        n_slots = table["slots"][0].as_py()
        n_buckets = table["buckets"][0].as_py()
        if table["shards"][0].as_py() == 1:
            return _SLOTS_SCHEMA.empty_table()
        for _, stream in _iter_token_streams(table, rules):
            slots = _dedupe_sorted(stream.hashes() % n_slots)
            parts = np.split(
                slots,
                slots.searchsorted(np.arange(1, n_buckets) * (n_slots // n_buckets)),
            )
            rows += [
                group_key | {"bucket": bucket, "taken": pack_sorted(part)}
                for bucket, part in enumerate(parts)
                if len(part)
            ]
        return pa.Table.from_pylist(rows, _SLOTS_SCHEMA)

    def filter_shared_slots(table: pa.Table) -> pa.Table:
        parts = list(map(unpack_sorted, table["taken"].to_pylist()))
        sorted_slots = np.sort(slots := np.concatenate(parts))
        is_shared = _is_in(
            slots, sorted_slots[1:][sorted_slots[1:] == sorted_slots[:-1]]
        )
        shared_parts = list(
            map(
                np.compress,
                np.split(is_shared, np.cumsum(list(map(len, parts)))),
                parts,
            )
        )
        packed = pa.array(
            [pack_sorted(part) if len(part) else None for part in shared_parts],
            pa.binary(),
        )
        return (
            table.select(["host", "shard"]).append_column("taken", packed).drop_null()
        )

    occupied_slots = shards.groupBy("host", "shard").applyInArrow(
        emit_slots, from_arrow_schema(_SLOTS_SCHEMA)
    )
    return occupied_slots.groupBy("host", "bucket").applyInArrow(
        filter_shared_slots, "host string, shard long, taken binary"
    )


def _count_host_repeats(shards: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return, per `host` and `shard`, the packed host-wide page `counts` of the shard's repeated substrings.

    Counts are aggregated in hash buckets, none of which is much larger than the maximum shard size.
    """

    def count_shard_substrings(table: pa.Table, slots_table: pa.Table) -> pa.Table:
        (group_key,), rows = table.select(["host", "shard"])[:1].to_pylist(), []
        n_slots = table["slots"][0].as_py()
        n_buckets = table["buckets"][0].as_py()
        shared_slots = np.concatenate(
            [
                np.empty(0, np.int64),
                *map(unpack_sorted, slots_table["taken"].to_pylist()),
            ]
        )
        for skewed_key, stream in _iter_token_streams(table, rules):
            hashes, page_counts = stream.substrings()
            # Outside the shared slots, a stream's local counts are already final.
            is_candidate = (page_counts >= rules.margin_pages) | _is_in(
                hashes % n_slots, shared_slots
            )
            partitions = _partition_counts(
                hashes[is_candidate],
                page_counts[is_candidate],
                hashes[is_candidate] % n_buckets,
            )
            rows += [
                group_key | {"bucket": bucket, "crowd": skewed_key, "counts": part}
                for bucket, part in partitions
            ]
        return pa.Table.from_pylist(rows, _COUNTS_SCHEMA)

    def merge_counts(table: pa.Table) -> pa.Table:
        (group_key,) = table.select(["host", "bucket"])[:1].to_pylist()
        parts = list(map(_unpack_counts, table["counts"].to_pylist()))
        hashes, page_counts = map(np.concatenate, zip(*parts, strict=True))
        stream_ids = np.repeat(np.arange(len(parts)), [len(part) for part, _ in parts])
        _, hash_ids = np.unique(hashes, return_inverse=True)
        # Streams with the same skewed key hold duplicates of one page, so count them once.
        ids_by_key = {}
        skewed_keys = enumerate(table["crowd"].to_pylist())
        canonical_ids = np.array(
            [
                ids_by_key.setdefault(key or stream_id, stream_id)
                for stream_id, key in skewed_keys
            ]
        )[stream_ids]
        _, unique_indices = np.unique(
            canonical_ids * len(hashes) + hash_ids, return_index=True
        )
        totals = np.bincount(
            hash_ids[unique_indices], page_counts[unique_indices]
        ).astype(np.int64)[hash_ids]
        is_repeated = totals >= rules.margin_pages
        partitions = _partition_counts(
            hashes[is_repeated],
            totals[is_repeated],
            table["shard"].to_numpy()[stream_ids[is_repeated]],
        )
        return pa.Table.from_pylist(
            [
                group_key | {"shard": shard, "counts": part}
                for shard, part in partitions
            ],
            _COUNTS_SCHEMA,
        )

    partial_counts = _cogroup_by_shard(
        shards, _find_shared_slots(shards, rules)
    ).applyInArrow(count_shard_substrings, from_arrow_schema(_COUNTS_SCHEMA))
    return (
        partial_counts.groupBy("host", "bucket")
        .applyInArrow(merge_counts, partial_counts.schema)
        .select("host", "shard", "counts")
    )


def _compute_spreads(counts: pa.ChunkedArray, rules: RepeatRules) -> pa.Table:
    """Compute the `spread` of each `repeat` from a shard's packed host-wide counts."""
    parts = [np.empty((2, 0), np.int64), *map(_unpack_counts, counts.to_pylist())]
    hashes, page_counts = map(np.concatenate, zip(*parts, strict=True))
    page_share = page_counts / page_counts[hashes == _ANY_PAGE].max(initial=1)
    in_template = (page_share >= rules.template_share) & (
        page_counts >= rules.template_pages
    )
    return pa.table(
        {
            "repeat": hashes,
            "spread": np.where(
                in_template, _MAX_SPREAD, page_counts.clip(max=_MAX_SPREAD - 1)
            ),
        }
    )


def _cogroup_by_shard(shards: DataFrame, shard_stats: DataFrame):
    """Cogroup each shard's pages with its rows in `shard_stats`."""
    # Both sides share lineage, so rename the keys to avoid ambiguous column references.
    renamed = shard_stats.withColumnsRenamed({"host": "for_host", "shard": "for_shard"})
    return shards.groupBy("host", "shard").cogroup(
        renamed.groupBy("for_host", "for_shard")
    )


def _find_versioned_shards(
    shards: DataFrame, repeats: DataFrame, rules: RepeatRules
) -> DataFrame:
    """Return every `shard` of each `host` whose distinct pages share most of their article text.

    Such pages are treated as `versions` of one document, so their shared text is not a template.
    """

    def compute_template_surplus(table: pa.Table, shard_repeats: pa.Table) -> pa.Table:
        pages = _score_blocks(table["blocks"].unique(), shard_repeats, rules)
        content_hashes = [_content_hash([block for block, _ in page]) for page in pages]
        surplus = [
            sum(
                len(block.text) * (1 if spread == _MAX_SPREAD else -1)
                for block, spread in _article(page)
            )
            for page in pages
        ]
        host_columns = {
            name: pa.repeat(table[name][0], len(pages)) for name in ("host", "shards")
        }
        return pa.table(host_columns | {"content": content_hashes, "surplus": surplus})

    page_surplus = _cogroup_by_shard(shards, repeats).applyInArrow(
        compute_template_surplus,
        "host string, shards long, content binary, surplus long",
    )
    deduplicated = page_surplus.groupBy("content", "host", "shards").agg(
        F.max("surplus").alias("surplus")
    )
    versioned_hosts = (
        deduplicated.groupBy("host", "shards")
        .agg((F.sum("surplus") > 0).alias("versions"))
        .where("versions")
    )
    return versioned_hosts.select(
        "host", explode(sequence(lit(0), col("shards") - 1)).alias("shard"), "versions"
    )


def extract_main_text(
    pages: DataFrame,
    rules: RepeatRules = RepeatRules(),
    shard_pages: int = 500,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Extract the main text from each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text`, `n_chars` and `n_repeated_chars`. The text consists of the page's retained
    blocks, unmodified and in order, joined by newlines.

    The compressed visible text is shuffled once. A host with more than `shard_pages` pages or `shard_bytes` of
    HTML is sharded across several suffix arrays. Substrings are prefiltered by hash slot, candidate matches are
    aggregated by full hash, and all decisions are made per host, so shard size does not affect results.

    Null or empty HTML produces empty text, and malformed markup is parsed on a best-effort basis. Pages without
    a host are treated as one host. Duplicate pages and rows count once per host, but are all returned. Ties
    between containers go to the first. Empty input produces an empty result, and other columns are ignored.
    """
    shards = _shard_by_host(pages, shard_pages, shard_bytes)
    output_schema = pages.select("page_id", "url").schema[:].add("text", "string")
    output_schema = output_schema.add("n_chars", "long").add("n_repeated_chars", "long")

    def extract_shard_texts(table: pa.Table, stats: pa.Table) -> pa.Table:
        encoded = table["blocks"].combine_chunks().dictionary_encode()
        texts = _extract_page_texts(
            _score_blocks(encoded.dictionary, stats, rules),
            any(stats["versions"].to_pylist()),
        )
        row_texts = pa.Table.from_pylist(texts).take(encoded.indices)
        return row_texts.add_column(0, "url", table["url"]).add_column(
            0, "page_id", table["page_id"]
        )

    repeats = _count_host_repeats(shards, rules).repartition("host", "shard")
    # The join reuses the partitioning of `repeats`. Shards without repeats do not need the `versions` flag.
    shard_stats = repeats.join(
        _find_versioned_shards(shards, repeats, rules), ["host", "shard"], "left"
    )
    return _cogroup_by_shard(shards, shard_stats).applyInArrow(
        extract_shard_texts, output_schema
    )
