"""Conversion of email or forum threads into chat conversations by linking quotes to their source messages.

Linking uses only passage hashes and message indexes; the text is joined in at the end. No step collects a
whole thread, and the messages containing a repeated passage are searched only if one could be the best match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    format_string,
    get,
    inline,
    isnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starload.llm import quotes
from starload.llm.tasks import annotate
from starload.operators.joins import lookup_join
from starload.operators.ordered import max_before, with_window_columns, sum_before
from starload.scratch import materialize, materialize_with_metrics

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>"
UNKNOWN_ROLE = "unknown"
_QUOTE_KEY = ("thread", "message", "depth")


def _message_key() -> Column:
    """Build the key that identifies a message and orders it within its thread."""
    digest = xxhash64(isnull("role"), "role", "text").alias("digest")
    return struct("conv_id", isnull("turn").alias("unnumbered"), "turn", digest).alias(
        "identity"
    )


def _number_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and return `identity`, `thread`, `passages` and a zero-based per-thread `message` index."""
    schema = "passages array<struct<depth: int, hash: long, chars: int>>"
    hashed = annotate(messages.select(_message_key(), "text"), quotes.passages, schema)
    deduplicated = hashed.groupBy(xxhash64("identity"), "identity").agg(
        first("passages").alias("passages")
    )
    # Wrap the thread ID in a struct to make joins on it null-safe.
    with_thread = materialize(
        deduplicated.select(
            "identity", struct("identity.conv_id").alias("thread"), "passages"
        )
    )
    return materialize(
        with_window_columns(
            with_thread, ["thread"], ["identity"], message=sum_before(lit(1))
        )
    )


def _match_quoted_passages(passages: DataFrame) -> DataFrame:
    """Collect, per message and depth, the `cited` passages found in earlier messages, most frequent first.

    Each passage includes the number of earlier messages containing it (`holders`) and the `latest` of them.
    """
    is_unquoted = col("own")
    window_columns = {
        "holders": sum_before(is_unquoted.cast("long")),
        "latest": max_before(when(is_unquoted, col("message"))),
    }
    flagged = passages.withColumn("own", col("depth") == 0)
    windowed = with_window_columns(
        flagged, ["hash", "thread"], ["message", "own", "depth"], **window_columns
    )
    cited = sort_array(
        collect_list(struct("holders", "latest", "chars", "hash")), asc=False
    ).alias("cited")
    return (
        windowed.filter("latest IS NOT NULL AND NOT own")
        .groupBy(*_QUOTE_KEY)
        .agg(cited)
    )


def _select_best_candidate(
    candidates: DataFrame, source_passages: DataFrame
) -> DataFrame:
    """Select each quote's `best` candidate by matching `chars`, breaking ties by the latest `original`."""
    known_chars = expr(
        "aggregate(cited, 0L, (chars, p) -> chars + if(p.latest = original, p.chars, 0))"
    ).alias("chars")
    unverified = inline(
        expr("filter(cited, p -> p.holders > 1 AND p.latest > original)")
    )
    verified = candidates.select(*_QUOTE_KEY, "original", unverified).join(
        source_passages, source_passages.columns, "left_semi"
    )
    matches = candidates.select(*_QUOTE_KEY, "original", known_chars)
    matches = matches.union(verified.select(matches.columns))
    scores = matches.groupBy(*_QUOTE_KEY, "original").agg(F.sum("chars").alias("chars"))
    return scores.groupBy(*_QUOTE_KEY).agg(
        F.max(struct("chars", "original")).alias("best")
    )


def _required_passages() -> Column:
    """Return the repeated `cited` passages, at least one of which a message needs to beat the current `best`.

    A message containing only the most frequent passages can at most match all their characters, in which case
    it is no later than the minimum of their `latest` values. Passages are pruned while this upper bound does
    not exceed `best`.
    """

    def update_bound(acc: Column, passage: Column) -> Column:
        chars = acc["chars"] + passage["chars"]
        original = least(acc["original"], passage["latest"])
        upper_bound = struct(chars.alias("chars"), original.alias("original"))
        return upper_bound.withField(
            "passed", acc["passed"] + (upper_bound <= col("best")).cast("int")
        )

    n_pruned = aggregate(
        "cited",
        expr("struct(0L AS chars, message AS original, 0 AS passed)"),
        update_bound,
    )["passed"]
    return F.filter(
        F.slice("cited", n_pruned + 1, size("cited")),
        lambda passage: passage["holders"] > 1,
    )


def _find_quote_sources(numbered: DataFrame) -> DataFrame:
    """Find, per message and depth, the earlier message (`original`) that contains the most quoted text.

    Ties go to the later message. The latest source of each passage is scored first, followed by any other
    message that could rank higher.
    """
    passages = numbered.select("thread", "message", inline("passages"))
    source_passages = passages.filter("depth = 0").select(
        "hash", "thread", col("message").alias("original")
    )
    latest_sources = array_distinct("cited.latest")
    matched_quotes = materialize(_match_quoted_passages(passages))
    unambiguous = matched_quotes.filter(size(latest_sources) == 1).select(
        *_QUOTE_KEY, latest_sources[0].alias("original")
    )
    ambiguous = matched_quotes.filter(size(latest_sources) > 1)

    scored = ambiguous.join(
        _select_best_candidate(
            ambiguous.withColumn("original", explode(latest_sources)), source_passages
        ),
        list(_QUOTE_KEY),
    )
    initial_matches, metrics = materialize_with_metrics(
        scored.withColumn("decisive", _required_passages()),
        open=F.sum(size("decisive")),
    )
    best_matches = initial_matches.select(*_QUOTE_KEY, "best")
    if metrics["open"]:
        sources = initial_matches.select(*_QUOTE_KEY, inline("decisive")).join(
            source_passages, ["hash", "thread"]
        )
        alternatives = (
            sources.filter("original < latest")
            .groupBy(*_QUOTE_KEY)
            .agg(collect_set("original").alias("rivals"))
        )
        candidates = initial_matches.join(alternatives, list(_QUOTE_KEY)).withColumn(
            "original", explode("rivals")
        )
        best_matches = (
            best_matches.union(_select_best_candidate(candidates, source_passages))
            .groupBy(*_QUOTE_KEY)
            .agg(F.max("best").alias("best"))
        )
    return unambiguous.union(best_matches.select(*_QUOTE_KEY, "best.original"))


def _resolve_parents(numbered: DataFrame) -> DataFrame:
    """Return `thread`, `message`, its `parent` (-1 if none) and whether the link comes from a quote (`quoted`)."""
    quote_sources = _find_quote_sources(numbered)
    ancestors = sort_array(collect_list(struct("depth", "original")))["original"]
    reply_chains = quote_sources.groupBy("thread", "message").agg(
        array_prepend(ancestors, col("message")).alias("line")
    )

    # Nested quotes also identify the parents of the quoted messages. Prefer the least nested evidence.
    edges = reply_chains.selectExpr(
        "thread", "line", "posexplode(slice(line, 2, size(line))) AS (distance, parent)"
    )
    quote_links = edges.selectExpr(
        "thread",
        "line[distance] AS message",
        "parent",
        "-distance AS strength",
        "true AS quoted",
    )
    fallback_links = numbered.selectExpr(
        "thread", "message", "message - 1 AS parent", "0 AS strength", "false AS quoted"
    )
    best = F.max(struct("quoted", "strength", "parent")).alias("best")
    best_links = (
        quote_links.filter("parent < message")
        .unionByName(fallback_links)
        .groupBy("thread", "message")
        .agg(best)
    )
    return best_links.select("thread", "message", "best.parent", "best.quoted")


def _with_branches(parents: DataFrame, block_size: int) -> DataFrame:
    """Add `branch`, the root of each message's chain of first replies.

    Chains are resolved within blocks of a thread, then across blocks by pointer jumping.
    """
    first_replies = (
        parents.filter("parent >= 0")
        .groupBy("thread", "parent")
        .agg(F.min("message").alias("message"))
    )
    with_predecessor = parents.join(
        first_replies.withColumnRenamed("parent", "above"),
        ["thread", "message"],
        "left",
    )

    def append_root(acc: Column, link: Column) -> Column:
        predecessor = link["above"]
        fallback = struct(
            coalesce(predecessor, link["message"]).alias("branch"),
            predecessor.isNull().alias("final"),
        )
        return array_append(
            acc,
            coalesce(get(acc, (predecessor - col("base")).try_cast("int")), fallback),
        )

    block_start = (col("message") - col("message") % block_size).alias("base")
    links = sort_array(
        collect_list(struct("message", "parent", "quoted", "above"))
    ).alias("links")
    roots = aggregate(
        "links",
        array().cast("array<struct<branch: long, final: boolean>>"),
        append_root,
    ).alias("ends")
    blocks = (
        with_predecessor.groupBy("thread", block_start)
        .agg(links)
        .select("thread", "links", roots)
    )
    branches = blocks.select("thread", inline(arrays_zip("links", "ends"))).select(
        "thread", "links.*", "ends.*"
    )
    while True:
        branches, metrics = materialize_with_metrics(
            branches, unfinished=count_if(~col("final"))
        )
        if not metrics["unfinished"]:
            return branches
        pointers = branches.select(
            "thread",
            col("message").alias("branch"),
            struct("branch", "final").alias("onward"),
        )
        updated = branches.filter("NOT final").join(pointers, ["thread", "branch"])
        updated = updated.withColumns(
            {name: col("onward")[name] for name in ("branch", "final")}
        ).drop("onward")
        branches = branches.filter("final").unionByName(updated)


def _assign_message_parts(linked: DataFrame, part_size: int) -> DataFrame:
    """Return one row per `message` and `part` it appears in, with its occurrences collected in `uses`.

    This way, the text of a message with many replies is shuffled once per part instead of once per branch.
    """
    message_entry = struct("message", "quoted")
    parent_entry = when(
        expr("message = branch AND parent >= 0"),
        expr("struct(parent AS message, false AS quoted)"),
    )
    part = expr(f"message DIV {part_size}").alias("part")
    occurrences = linked.select(
        "thread",
        "branch",
        part,
        inline(array_compact(array(message_entry, parent_entry))),
    )
    return occurrences.groupBy("thread", "message", "part").agg(
        collect_list(struct("branch", "quoted")).alias("uses")
    )


def build_conversations(
    messages: DataFrame, template: str = CHAT_TEMPLATE, part_size: int = 512
) -> DataFrame:
    """Build reply-ordered conversations with quotes removed from `messages` (`conv_id`, `turn`, `role`, `text`).

    A message's parent is the earlier message in its thread that it quotes most, at the shallowest depth with a
    match. Ties go to the later message; without a match, the parent is the previous message. The first reply
    continues a conversation, and each additional reply starts a new `branch` that begins with its parent.
    Conversations are split into a new `part` every `part_size` messages of the thread.

    Returns `conv_id`, `branch`, `part`, `turns`, `n_messages`, `n_quote_links` (the replies linked by quotes)
    and `text`, with each role and full message formatted using `template`. Rows with a null `conv_id` form one
    thread, null turns sort last and tied turns are ordered by a hash of role and text. A null role becomes
    `unknown`, and null or quote-only text becomes an empty message. Duplicate rows count once. Empty input
    produces an empty result, and other columns are ignored.
    """
    numbered = _number_messages(messages)
    linked = _with_branches(materialize(_resolve_parents(numbered)), part_size)
    assignments = _assign_message_parts(linked, part_size).join(
        numbered.select("thread", "message", "identity"), ["thread", "message"]
    )

    bodies = annotate(
        messages.select(_message_key(), "role", "text"), quotes.own_words, "body string"
    )
    rendered = format_string(
        template, coalesce("role", lit(UNKNOWN_ROLE)), "body"
    ).alias("rendered")
    deduplicated = bodies.groupBy(xxhash64("identity").alias("draw"), "identity").agg(
        first(rendered).alias("rendered")
    )
    with_text = assignments.withColumn("draw", xxhash64("identity")).join(
        deduplicated, ["draw", "identity"]
    )
    parts = with_text.withColumn("conv_id", col("thread.conv_id")).repartition(
        "conv_id", "part"
    )
    sorted_messages = sort_array(
        collect_list(struct("message", "identity.turn", "rendered"))
    )
    return (
        parts.select("*", inline("uses"))
        .groupBy("conv_id", "branch", "part")
        .agg(
            sorted_messages["turn"].alias("turns"),
            count("*").alias("n_messages"),
            count_if("quoted").alias("n_quote_links"),
            array_join(sorted_messages["rendered"], "\n").alias("text"),
        )
    )
