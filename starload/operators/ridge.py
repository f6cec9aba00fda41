"""Ridge regression on categorical factors with any number of levels.

MLlib would broadcast one coefficient per level. Here the coefficients stay in a DataFrame, and the
normal equations are solved with the conjugate gradient variant of Chronopoulos and Gear (1989),
which needs one Spark action per iteration.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from starload.operators.conform import union_by_name
from starload.operators.joins import lookup_joins
from starload.scratch import frees_its_steps, materialize, materialize_with_metrics

MAX_ITERATIONS = 1_000


def _unpivot_factors(
    cells: DataFrame, factors: Sequence[str], *value_columns: str
) -> DataFrame:
    return cells.unpivot(list(value_columns), list(factors), "factor", "level")


def _sum_by_level(df: DataFrame) -> DataFrame:
    value_columns = [name for name in df.columns if name not in ("factor", "level")]
    return df.groupBy("factor", "level").agg(
        *[F.sum(name).alias(name) for name in value_columns]
    )


def _with_matrix_product(
    cells: DataFrame, state: DataFrame, factors: Sequence[str], penalty: float
) -> DataFrame:
    """Add `product`, the normal-equations matrix times the preconditioned residual (`scaled`)."""
    lookups = {
        (factor,): state.filter(col("factor") == factor)
        .select("level", "scaled")
        .toDF(factor, f"_{factor}")
        for factor in factors
    }
    cells = lookup_joins(cells, lookups, spread_by=factors)
    cells = cells.withColumn(
        "product", col("rows") * sum(col(f"_{factor}") for factor in factors)
    )
    penalty_terms = state.withColumn("product", col("scaled") * penalty)
    return _sum_by_level(
        union_by_name(penalty_terms, _unpivot_factors(cells, factors, "product"))
    )


@frees_its_steps
def fit_effects(
    df: DataFrame,
    factors: Sequence[str],
    target: Column,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Fit each level's effect on the mean-centred target and return `factor`, `level`, `rows` and `effect`.

    The effects minimise the sum of squared errors plus an L2 term weighted by `penalty`. Each is within
    `tolerance` of the exact solution, as the error is bounded by the residual norm divided by `penalty`.
    """
    cells, target_stats = materialize_with_metrics(
        df.groupBy(*factors).agg(
            count("*").alias("rows"), F.sum(target).alias("total")
        ),
        mean=zeroifnull(F.sum("total") / F.sum("rows")),
    )
    centred = cells.withColumn(
        "residual", col("total") - col("rows") * target_stats["mean"]
    )
    state = materialize(
        _sum_by_level(_unpivot_factors(centred, factors, "rows", "residual"))
    )
    state = state.withColumns(
        dict.fromkeys(("effect", "direction", "direction_product"), lit(0.0))
    )

    prev_energy, step_size = math.inf, 1.0
    for _ in range(MAX_ITERATIONS):
        preconditioned = state.withColumn(
            "scaled", col("residual") / (col("rows") + penalty)
        )
        state, metrics = materialize_with_metrics(
            _with_matrix_product(cells, preconditioned, factors, penalty),
            squared_residual=expr("zeroifnull(sum(residual * residual))"),
            energy=expr("sum(residual * scaled)"),
            curvature=expr("sum(product * scaled)"),
        )
        if math.sqrt(metrics["squared_residual"]) <= tolerance * penalty:
            return state.select("factor", "level", "rows", "effect")
        beta = metrics["energy"] / prev_energy
        step_size = metrics["energy"] / (
            metrics["curvature"] - beta * metrics["energy"] / step_size
        )
        prev_energy = metrics["energy"]
        direction = col("scaled") + col("direction") * beta
        direction_product = col("product") + col("direction_product") * beta
        state = state.withColumns(
            {
                "direction": direction,
                "direction_product": direction_product,
                "effect": col("effect") + direction * step_size,
                "residual": col("residual") - direction_product * step_size,
            }
        )
    raise ArithmeticError(f"The effects did not converge in {MAX_ITERATIONS} steps.")
