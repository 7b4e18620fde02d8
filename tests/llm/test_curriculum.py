"""Check source targets against iterative budget redistribution, and training positions against the schedule integrals."""

import random

import numpy as np
import pytest

from cohortkit.llm.curriculum import MixConfig, mix_documents, plan_curriculum
from tests.llm.corpus import documents, uses_python_workers
from tests.support import collect_sorted_rows, session_settings, with_many_partitions

SCHEMA = "doc_id long, text string, source string"
N_DOCUMENTS = {"B": 60, "a": 900, "b": 250, "é": 500, None: 300}
ROWS = [
    (doc_id, "w " * random.Random(doc_id).randint(1, 9), source)
    for doc_id, source in enumerate(
        source for source, n in N_DOCUMENTS.items() for _ in range(n)
    )
]
MIX = MixConfig([(0, 6), (1,), (8, 0, 0)], budget=1.5, max_epochs=2)


def redistribute_targets(
    sizes: list[int], weights: list[float], budget: float, max_epochs: int
) -> list[float]:
    capped = set()
    while len(capped) < len(sizes):
        remaining_budget = budget * sum(sizes) - sum(
            max_epochs * sizes[i] for i in capped
        )
        budget_per_weight = remaining_budget / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            max_epochs * size if i in capped else weights[i] * budget_per_weight
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                i for i, target in enumerate(targets) if target > max_epochs * sizes[i]
            }
        ):
            return targets
        capped |= over_cap
    return [max_epochs * size for size in sizes]


@pytest.fixture(scope="module")
def plan(spark):
    with with_many_partitions(spark):
        return plan_curriculum(documents(spark, ROWS, SCHEMA), MIX)


@pytest.fixture(scope="module")
def uses(plan):
    return (
        plan.sequence.join(plan.documents, ["serial", "key"])
        .orderBy("position")
        .fillna("~", "source")
        .toPandas()
    )


def test_source_totals_are_within_half_a_document_of_redistributed_targets(uses):
    sizes = [
        sum(len(text.split()) for _, text, doc_source in ROWS if doc_source == source)
        for source in N_DOCUMENTS
    ]
    for source, size, target in zip(
        N_DOCUMENTS, sizes, redistribute_targets(sizes, [3, 1, 2, 3, 1], 1.5, 2)
    ):
        source_samples = uses[uses.source == (source or "~")]
        assert set(source_samples.source_size) == {size} and list(
            source_samples.target.unique()
        ) == [pytest.approx(target)]
        assert abs(source_samples["size"].sum() - target) <= 4.5
    assert uses.serial.value_counts().max() == 2


def test_short_documents_fill_remaining_budget_when_long_ones_would_exceed_it(spark):
    sizes = [400, 300, 200] + [10] * 110
    rows = [
        (1000 * source + n, "w " * size, str(source))
        for source in range(20)
        for n, size in enumerate(sizes)
    ]
    plan = plan_curriculum(
        documents(spark, rows, SCHEMA), MixConfig([(1,)], budget=1.3, max_epochs=2)
    )
    samples = (
        plan.sequence.join(plan.documents, ["serial", "key"])
        .orderBy("position")
        .toPandas()
    )
    for _, source_samples in samples.groupby("source"):
        assert source_samples["size"].sum() == 2600 and (
            source_samples.epoch == 0
        ).sum() == len(sizes)
        assert list(2600 * source_samples.time) == pytest.approx(
            list(source_samples["size"].cumsum() - source_samples["size"] / 2)
        )


@pytest.mark.parametrize(("budget", "n_uses"), [(0.19, 2), (0.11, 1), (1.99, 20)])
def test_source_with_only_long_documents_rounds_to_nearest_document(
    spark, budget, n_uses
):
    docs = documents(spark, [(doc_id, "w " * 100, "a") for doc_id in range(10)], SCHEMA)
    assert (
        plan_curriculum(docs, MixConfig([(1,)], budget, max_epochs=2)).sequence.count()
        == n_uses
    )


def test_cumulative_word_counts_follow_schedules(uses):
    assert (
        list(uses.position) == list(range(len(uses)))
        and uses.time.is_monotonic_increasing
    )
    integrals = {
        "é": lambda t: t**2,
        "a": lambda t: t,
        "b": lambda t: 1 - (1 - 2 * min(t, 0.5)) ** 2,
    }
    for source, integral in integrals.items():
        source_samples = uses[uses.source == source]
        for time in np.linspace(0, 1, 21):
            assert (
                abs(
                    source_samples["size"][source_samples.time <= time].sum()
                    - source_samples.target.iloc[0] * integral(time)
                )
                <= 4.5
            )


def test_output_order_is_independent_of_input_order_and_partitioning(spark, uses):
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        mixed_df = mix_documents(
            documents(spark, ROWS[::-1], SCHEMA).repartition(7), MIX
        )
        assert [row.doc_id for row in mixed_df.collect()] == [
            key["id"] for key in uses.key
        ]
    assert not uses_python_workers(mixed_df)


def test_handles_edge_case_rows_and_per_source_schedules(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "empty"),
        (None, "x", None),
        (3, "y z", "a"),
        (3, "y z", "a"),
    ]
    rows += [(4, "x", "unlisted"), (5, "w " * 500_000, "a")]
    docs = documents(spark, rows, SCHEMA).withColumnRenamed("part", "position")
    config = MixConfig({"a": [1], None: [2, 0], "empty": [5]}, budget=9, max_epochs=2)
    mixed_df = mix_documents(docs, config)
    assert set(mixed_df.columns) == {*docs.columns, "epoch", "time"}
    assert collect_sorted_rows(mixed_df.groupBy("doc_id").count()) == [
        (None, 2),
        (3, 4),
        (5, 2),
    ]
    assert collect_sorted_rows(mixed_df.select("position")) == [(n,) for n in range(8)]
    assert mix_documents(docs.limit(0), config).collect() == []


@pytest.mark.parametrize("schedules", [[], [()], [(1, -1)]])
def test_rejects_invalid_schedules(schedules):
    with pytest.raises(ValueError, match="schedules"):
        MixConfig(schedules)
