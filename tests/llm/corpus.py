"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.columns import create_small_dataframe

# Column names that the operators use internally.
CLASHING_NAMES = """row key node parent bucket count data spans start end tokens hash size serial target weight
prediction score language content scope messages part perspective id found grade draw reading""".split()


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def random_text(n_words: int, seed: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate random words of three to eight letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan
        for node in ("EvalPython", "MapInArrow", "MapInPandas", "FlatMapGroups")
    )
