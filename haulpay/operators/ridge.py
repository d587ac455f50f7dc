"""Ridge regression on two crossed factors, with both the data and the coefficients distributed.

Samples are aggregated into cells, each with a level ``a`` of the first factor, a level ``b`` of the
second, a sample count ``n`` and a response sum ``total``. The second factor is eliminated in closed
form. The reduced system is solved with the Chronopoulos and Gear (1989) variant of preconditioned
conjugate gradients, which needs one pass over the cells per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.operators.joins import lookup_join
from haulpay.sources.datasets import IterationStager, stage

_MAX_ITERATIONS = 1000


def fit_crossed_effects(
    samples: DataFrame,
    factors: tuple[str, str],
    response: str,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Fit ``response`` as the sum of one effect per factor, with no intercept.

    Minimises the squared errors plus ``penalty`` times the squared effects. Returns ``factor``,
    ``level``, ``sample_count`` and ``effect``, with each effect within ``tolerance`` of the optimum.
    """
    cells = stage(
        samples.groupBy(F.col(factors[0]).alias("a"), F.col(factors[1]).alias("b")).agg(
            F.count("*").alias("n"), F.sum(response).alias("total")
        )
    )
    first_effects = _solve_first_effects(cells, penalty, tolerance)
    residuals = lookup_join(
        cells, first_effects.select("a", "effect"), ["a"]
    ).withColumn("total", F.col("total") - F.col("n") * F.col("effect"))
    second_effects = _solve_second_effects(residuals, penalty)
    effects = first_effects.select(F.lit(factors[0]), "*").union(
        second_effects.select(F.lit(factors[1]), "*")
    )
    return effects.toDF("factor", "level", "sample_count", "effect")


def _solve_second_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """Return each ``b`` with its ``count`` and its ``effect``, fitted to the cell totals alone."""
    count = F.sum("n")
    effect = F.sum("total") / (count + penalty)
    return cells.groupBy("b").agg(count.alias("count"), effect.alias("effect"))


def _build_reduced_system(cells: DataFrame, penalty: float) -> DataFrame:
    """Return each ``a`` with its ``count``, matrix ``diagonal`` and ``residual`` at zero effects."""
    n = F.col("n")
    return (
        lookup_join(cells, _solve_second_effects(cells, penalty), ["b"])
        .groupBy("a")
        .agg(
            F.sum(n).alias("count"),
            (F.sum(n * (1 - n / (F.col("count") + penalty))) + penalty).alias(
                "diagonal"
            ),
            F.sum(F.col("total") - n * F.col("effect")).alias("residual"),
        )
    )


def _apply_reduced_matrix(
    state: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Add ``image``, the matrix-vector product of the reduced system and the ``guess`` column."""
    joined = lookup_join(cells, state.select("a", "guess"), ["a"])
    second_effects = _solve_second_effects(
        joined.withColumn("total", F.col("n") * F.col("guess")), penalty
    )
    cross_terms = (
        lookup_join(cells, second_effects, ["b"])
        .groupBy("a")
        .agg(F.sum(F.col("n") * F.col("effect")).alias("absorbed"))
    )
    matvec = (F.col("count") + penalty) * F.col("guess") - F.col("absorbed")
    return state.join(cross_terms, "a").withColumn("image", matvec).drop("absorbed")


def _solve_first_effects(
    cells: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve the reduced system, returning each ``a`` with its ``count`` and ``effect``."""
    residual = F.col("residual")
    precond_residual = F.col("guess")
    matvec = F.col("image")
    initial_values = dict.fromkeys(
        ("effect", "direction", "direction_image"), F.lit(0.0)
    )
    state = _build_reduced_system(cells, penalty).withColumns(initial_values)
    prev_sq_norm = float("inf")
    alpha = 1.0
    stager = IterationStager()
    for _ in range(_MAX_ITERATIONS):
        state = state.withColumn("guess", residual / F.col("diagonal"))
        state = stager.stage(_apply_reduced_matrix(state, cells, penalty))
        max_residual, sq_norm, curvature = state.agg(
            F.max(F.abs(residual)),
            F.sum(residual * precond_residual),
            F.sum(matvec * precond_residual),
        ).first()
        # The normal equations are diagonally dominant by a margin of ``penalty``, so the error in
        # each effect is at most max_residual / penalty.
        if max_residual is None or max_residual <= tolerance * penalty:
            return state.select("a", "count", "effect")
        beta = sq_norm / prev_sq_norm
        prev_sq_norm = sq_norm
        alpha = sq_norm / (curvature - beta * sq_norm / alpha)
        direction = precond_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "direction_image": direction_matvec,
            }
        )
    raise ArithmeticError(
        f"the effects did not converge in {_MAX_ITERATIONS} iterations"
    )
