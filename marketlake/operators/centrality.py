"""PageRank over the item co-occurrence graph, computed without materializing its edges.

An item's incoming score is the sum of all item contributions across its baskets, minus its own contributions.
Each iteration is therefore linear in the number of basket lines, regardless of basket size.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import cycle, islice

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from marketlake.operators.baskets import Baskets
from marketlake.operators.joins import lookup, repeated_lookup
from marketlake.workspace import materialize, new_folder

DAMPING = 0.85
MAX_ITERATIONS = 200


def pagerank(
    baskets: Baskets, tolerance: float = 0.01, damping: float = DAMPING
) -> DataFrame:
    """Compute the ``score`` of each ``item`` that has a neighbour, weighting edges by the number of shared baskets.

    Scores sum to 1, and each is within the relative ``tolerance`` of the exact solution. This follows from the
    convergence criterion: let ``min_ratio`` be the minimum score per unit of edge weight. If no score would change by
    more than ``e * (teleport + (1 - damping) * min_ratio * weight)``, the relative error is at most ``2e / (1 - e)``.
    """
    lines = baskets.shared_lines()
    aggregates = [
        count("*").alias("item_baskets"),
        F.sum(col("basket_size") - 1).cast("double").alias("weight"),
    ]
    items = materialize(lines.groupBy("item").agg(*aggregates), "items")
    item_count, total_weight, max_weight = items.agg(
        count("*"), F.sum("weight"), F.max("weight")
    ).first()
    if not item_count:
        return items.select("item", lit(0.0).alias("score"))

    score = col("score")
    previous_score = col("earlier")
    weight = col("weight")
    teleport = (1 - damping) / item_count
    updated_score = teleport + damping * col("received")
    min_ratio = teleport / max_weight + damping / total_weight
    state = items.withColumn(
        "score", teleport + damping * weight / total_weight
    ).withColumn("earlier", score)

    # Alternate between two checkpoint directories so that disk usage does not grow with the iteration count.
    spark = items.sparkSession
    checkpoint_paths = cycle([f"{new_folder(spark, 'scores')}/rows" for _ in range(2)])
    with _score_propagator(
        lookup(lines, items.drop("weight"), "item", skew_of=baskets.lines)
    ) as propagate_scores:
        for chebyshev_weight, path in zip(
            islice(_chebyshev_weights(damping), MAX_ITERATIONS), checkpoint_paths
        ):
            next_state = propagate_scores(state).select(
                *items.columns,
                (
                    previous_score + chebyshev_weight * (updated_score - previous_score)
                ).alias("score"),
                score.alias("earlier"),
                updated_score.alias("stepped"),
                (
                    F.abs(updated_score - score)
                    / (teleport + (1 - damping) * min_ratio * weight)
                ).alias("change"),
            )
            observation = Observation()
            metrics = F.max("change").alias("change"), F.min(score / weight).alias(
                "floor"
            )
            next_state.observe(observation, *metrics).write.parquet(path, "overwrite")
            state = spark.read.schema(next_state.schema).parquet(path)
            if observation.get["change"] <= tolerance / (2 + tolerance):
                return state.select("item", col("stepped").alias("score"))
            min_ratio = max(observation.get["floor"], 0.0)
    raise RuntimeError(f"The scores did not settle within {MAX_ITERATIONS} passes.")


@contextmanager
def _score_propagator(lines: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that distributes scores by edge weight and adds each item's incoming total as ``received``."""
    contribution = col("score") / col("weight")
    lines = materialize(lines, "lines")
    with (
        repeated_lookup(lines, "item", "item_baskets") as join_by_item,
        repeated_lookup(
            lines.drop("item_baskets"), "basket", "basket_size"
        ) as join_by_basket,
    ):

        def propagate_scores(df: DataFrame) -> DataFrame:
            line_contributions = join_by_item(
                df.select("item", "item_baskets", contribution.alias("share"))
            )
            basket_sums = line_contributions.groupBy("basket", "basket_size").agg(
                F.sum("share").alias("pooled")
            )
            sums = (
                join_by_basket(basket_sums)
                .groupBy("item")
                .agg(F.sum("pooled").alias("pooled"))
            )
            return df.join(sums, "item").withColumn(
                "received", col("pooled") - col("item_baskets") * contribution
            )

        yield propagate_scores


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield weights for Chebyshev semi-iteration (Golub and Varga, 1961), which applies because edges are symmetric.

    With a damping factor of 0.85, the error shrinks by a factor of 0.56 per iteration, versus a guaranteed 0.85 for
    plain power iteration.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
