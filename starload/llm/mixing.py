"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A source's target implies a fractional number of copies of each of its documents. The fractions are paired,
and word mass is randomly transferred between them until one is rounded to 0 or 1. This preserves both each
document's expected share and the total word count. The residual fraction carries over to the next step in a
tree aggregation of small groups, so no task has to hold an entire source. Only DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starload.llm.words import word_count
from starload.operators.joins import lookup_join
from starload.scratch import materialize, materialize_with_metrics

_DRAW_RANGE = 1 << 53


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `weights` round-robin to sources in code point order, nulls last."""
    ordered = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    sources = materialize(
        ordered.withColumns(
            {"part": spark_partition_id(), "n": monotonically_increasing_id()}
        )
    )
    # One row per sort partition, which bounds the size of both the window and the broadcast.
    partitions = sources.groupBy("part").agg(
        count("*").alias("sources"), F.max("n").alias("last")
    )
    offsets = partitions.select(
        "part",
        (F.sum("sources").over(Window.orderBy("part")) - col("last") - 1).alias(
            "shift"
        ),
    )
    weight = get(
        lit([float(value) for value in weights]),
        expr(f"int((n + shift) % {len(weights)})"),
    )
    return sources.join(broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Allocate a word budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight = 0.0
    prev_n_capped = None
    while True:
        is_capped = cap <= weight * words_per_weight
        aggs = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*aggs).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return least(cap, weight * words_per_weight)
        prev_n_capped = n_capped
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )


def _pivotal_sampling_step(held: Column, other: Column) -> Column:
    """Round one of two fractions (`mass` / `size`, in words) to 0 or 1 and carry the other forward."""
    mass = held["mass"] + other["mass"]
    upper = least(mass, held["size"])
    lower = mass - least(mass, other["size"])
    draw = pmod(xxhash64(held["key"], other["key"]), lit(_DRAW_RANGE)) / _DRAW_RANGE

    def build_state(
        fraction: Column, residual_mass: Column, rounded_up: Column
    ) -> Column:
        fields = [fraction[name].alias(name) for name in ("key", "size")]
        return struct(
            *fields, residual_mass.alias("mass"), rounded_up.alias("rounded_up")
        )

    def transfer(receiver: Column, donor: Column) -> Column:
        overflow = build_state(
            donor,
            mass - receiver["size"],
            array_append(held["rounded_up"], receiver["key"]),
        )
        return when(mass >= receiver["size"], overflow).otherwise(
            build_state(receiver, mass, held["rounded_up"])
        )

    return when(
        draw * (upper - lower) < held["mass"] - lower, transfer(held, other)
    ).otherwise(transfer(other, held))


def _round_fractions(
    fractions: DataFrame, max_source_rows: int, fan_in: int
) -> DataFrame:
    """Return `source` and `key` of the rounded-up fractions. `node` is each one's leaf in the aggregation tree."""
    initial = expr(
        "named_struct('key', 0L, 'size', 0L, 'mass', 0D, 'rounded_up', cast(array() AS array<long>))"
    )
    state = aggregate(
        sort_array(collect_list(struct("key", "size", "mass"))),
        initial,
        _pivotal_sampling_step,
    )
    selected_by_level = []
    while not selected_by_level or fan_in ** len(selected_by_level) < max_source_rows:
        level = materialize(
            fractions.groupBy("source", "node").agg(state.alias("held"))
        )
        selected_by_level.append(
            level.select("source", explode("held.rounded_up").alias("key"))
        )
        fractions = level.selectExpr(
            "source", f"node DIV {fan_in} AS node", "held.*"
        ).filter("size > 0")
    selected_by_level.append(
        fractions.filter("2 * mass >= size").select("source", "key")
    )
    return reduce(DataFrame.unionByName, selected_by_level)


def _row_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("key")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that specifies how many copies of each document in `docs` to include."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    rounded_up: DataFrame
    seed: int

    def _with_copies(self, keyed: DataFrame) -> DataFrame:
        # Use a shuffle hash join: the selected keys grow with the corpus, but cost a task only a few bytes per row.
        selected = self.rounded_up.selectExpr(
            "source AS won_in", "key AS winner", "1 AS extra"
        ).hint("shuffle_hash")
        flagged = keyed.join(
            selected, expr("key = winner AND source <=> won_in"), "left"
        )
        joined = lookup_join(flagged, self.targets, ["source"], spread_by=["key"])
        return joined.withColumn(
            "copies", (floor("rate") + zeroifnull("extra")).cast("int")
        )

    def shares(self) -> DataFrame:
        """Return each row's contribution to the mixture without rereading the text.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies`.
        """
        counted = self._with_copies(self.sizes).withColumn(
            "taken", col("size") * col("copies")
        )
        return counted.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per planned copy."""
        keyed = self.docs.select(
            struct("*").alias("row"), "source", _row_key(self.seed)
        )
        repeated = self._with_copies(keyed).select(
            "row", explode(array_repeat(lit(0), col("copies")))
        )
        return repeated.select("row.*")


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> Mixture:
    """Plan a mixture of `docs` (`doc_id`, `source`, `text`) with `scale` times their total word count.

    The word budget is allocated by `weights` (`source`, `weight`), capped at `max_repeats` times each source's
    size. Documents are never split. A source's final fraction is rounded to the nearest integer, so it misses its
    target by at most half a document. Sampling is hash-based, so reruns and task retries are deterministic.

    Null is treated as a regular source. Duplicate weights for a source are summed, and a source without a
    positive weight is not sampled. Null or blank text has zero words. Rows with the same id, source and text
    are rounded as one document. Empty input gives an empty mixture, and other columns do not affect the plan.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    sizes = materialize(
        docs.select(
            "doc_id", "source", _row_key(seed), word_count("text").alias("size")
        )
    )
    counts = sizes.selectExpr("source", "size AS source_size", "1 AS rows")
    combined = counts.unionByName(
        weights.select("source", "weight").filter("weight > 0"),
        allowMissingColumns=True,
    )
    totals = combined.groupBy("source").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]]
    )
    sources, metrics = materialize_with_metrics(
        totals, words=F.sum("source_size"), most_rows=F.max("rows")
    )

    target = _allocate_budget(sources, scale * (metrics["words"] or 0), max_repeats)
    targets = sources.withColumns(
        {"target": target, "rate": zeroifnull(try_divide(target, "source_size"))}
    )
    sizes_by_key = sizes.groupBy("source", "key").agg(F.sum("size").alias("size"))
    fractions = lookup_join(
        sizes_by_key, targets, ["source"], spread_by=["key"]
    ).withColumns(
        {
            "mass": col("size") * (col("rate") % 1),
            "node": pmod("key", ceil(col("rows") / fan_in)),
        }
    )
    rounded_up = _round_fractions(
        fractions.filter("mass > 0"), metrics["most_rows"] or 0, fan_in
    )
    return Mixture(docs, sizes, targets, rounded_up, seed)
