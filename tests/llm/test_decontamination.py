"""Tests for detecting benchmark items in documents, verbatim or with substituted slot values. The questions are synthetic."""

import pytest

from cohortkit.llm import decontamination
from cohortkit.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    build_template,
    tokenize,
)
from cohortkit.operators.columns import create_small_dataframe
from tests.llm.corpus import documents, random_text, uses_python_workers
from tests.support import collect_sorted_rows, disable_broadcast_joins

QUESTION_TEMPLATE = (
    "{0} buys {3} {5} of flour at the market and gives {4} {5} of it to {1}. "
    "How much more flour does {2} have than {1} after they walk home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ann", "Bo", "Ann", "12", "3", "kg")
SHORT_QUESTION = "which of these rivers does not reach the sea"
NUMERIC_TABLE_TEXT = "scores: " + " ".join(map(str, range(20)))
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TABLE_TEXT),
    (4, "too short to count"),
    (5, None),
    (6, ""),
]

# (text, expected benchmark item IDs, whether slot values were substituted)
CASES = [
    (ORIGINAL_QUESTION, [1], False),
    (ORIGINAL_QUESTION.lower(), [1], False),
    (ORIGINAL_QUESTION.upper().replace(" ", " |\n"), [1], False),
    (" ".join(ORIGINAL_QUESTION.split()[5:18]), [1], False),
    (" ".join(ORIGINAL_QUESTION.split()[5:17]), [], False),
    (
        QUESTION_TEMPLATE.format("Émile", "Kim", "Émile", "1,250.5", "seven", "pounds"),
        [1],
        True,
    ),
    (
        QUESTION_TEMPLATE.format(
            "Mary Jane",
            "Jean-Luc Émile",
            "Mary Jane",
            "twenty-five",
            "two hundred",
            "tons",
        ),
        [1],
        True,
    ),
    (
        "Li Na buys forty-two tons of flour at the market and gives forty two grams of it to Li Na.",
        [],
        False,
    ),
    (
        "Kim buys 5 tons of flour at the market and gives 5 grams of it to Kim.",
        [],
        False,
    ),
    (ORIGINAL_QUESTION.replace("flour", "sand").replace("gives", "lends"), [], False),
    (SHORT_QUESTION, [2], False),
    (SHORT_QUESTION.removesuffix("sea") + "lake", [], False),
    (NUMERIC_TABLE_TEXT, [3], False),
    ("scores: " + " ".join(map(str, range(50, 70))), [], False),
    ("too short to count", [], False),
    (f"{SHORT_QUESTION}? {ORIGINAL_QUESTION}", [1, 2], False),
]


@pytest.fixture
def benchmark(spark):
    return documents(spark, BENCHMARK_ITEMS, "item_id long, text string")


def assert_contamination_flags(spark, benchmark):
    rows = [
        (doc_id, f"{random_text(30, doc_id)} {text} {random_text(30, -doc_id)}")
        for doc_id, (text, *_) in enumerate(CASES)
    ]
    flagged_df = flag_contaminated(documents(spark, rows), benchmark)
    actual = [
        (contaminated, item_ids, n_reworded > 0)
        for _, contaminated, item_ids, _, n_reworded in collect_sorted_rows(flagged_df)
    ]
    assert actual == [
        (bool(item_ids), item_ids, reworded) for _, item_ids, reworded in CASES
    ]
    assert not uses_python_workers(flagged_df)


def test_numbers_names_and_units_become_placeholders(spark):
    df = create_small_dataframe(
        spark, [("Zoë ran 3.5km in twenty minutes, at the GYM.",)], "text string"
    )
    [[template]] = df.select(build_template(tokenize(df.text))).collect()
    assert (
        " ".join(template) == "<name> ran <number> <unit> in <number> <unit> at the gym"
    )


def test_flags_copies_and_consistent_slot_substitutions(spark, benchmark):
    assert_contamination_flags(spark, benchmark)


def test_flags_variant_with_substituted_name_and_pronouns(spark):
    template = "{0} has {1} pens in {2} bag. {3} lends {2} friend some, who thanks {4}. How many are in {2} bag now?"
    benchmark_df = documents(
        spark,
        [(1, template.format("Ann", 9, "her", "She", "her"))],
        "item_id long, text string",
    )
    matching_text = template.format("Tom", 14, "his", "He", "him")
    non_matching_text = template.format("Tom", 14, "the", "Kim", "all")
    flagged_df = flag_contaminated(
        documents(spark, [(1, matching_text), (2, non_matching_text)]), benchmark_df
    )
    assert collect_sorted_rows(flagged_df) == [
        (1, True, [1], 10, 10),
        (2, False, [], 0, 0),
    ]


def test_multiword_slots_match_single_words_and_count_once(spark):
    item = QUESTION_TEMPLATE.format(
        "Mary Jane", "Li Na", "Mary Jane", "Twenty-five", "3", "kg"
    )
    benchmark_df = documents(spark, [(1, item)], "item_id long, text string")
    flagged_df = flag_contaminated(
        documents(spark, [(1, item), (2, ORIGINAL_QUESTION)]), benchmark_df
    )
    # The item has 35 words, or 30 tokens after merging multiword slots. One window falls between the substituted slots.
    assert collect_sorted_rows(flagged_df) == [
        (1, True, [1], 23, 0),
        (2, True, [1], 18, 17),
    ]


def test_consecutive_capitalised_words_still_match_verbatim(spark):
    title = "Who Painted The Quiet Harbour Of The Northern Isles"
    benchmark_df = documents(spark, [(1, title)], "item_id long, text string")
    docs = documents(
        spark,
        [
            (1, f"Quiz Night {title}?"),
            (2, "Ten Ways To Keep Your Garden Green All Summer Long"),
        ],
    )
    assert collect_sorted_rows(flag_contaminated(docs, benchmark_df)) == [
        (1, True, [1], 1, 0),
        (2, False, [], 0, 0),
    ]


def test_flags_are_unchanged_when_benchmark_is_too_large_to_broadcast(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", 3)
    with disable_broadcast_joins(spark):
        assert_contamination_flags(spark, benchmark)


def test_edge_case_rows_are_flagged_independently(spark, benchmark):
    clean_rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "same id"),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            (None, SHORT_QUESTION),
            (3, SHORT_QUESTION),
            (3, SHORT_QUESTION),
            (5, f"{random_text(100_000, 0)} {SHORT_QUESTION}"),
        ],
    )
    decontaminated_df = drop_contaminated(docs, benchmark)
    assert (
        decontaminated_df.columns == docs.columns
        and collect_sorted_rows(decontaminated_df.select("doc_id", "text"))
        == clean_rows
    )
    flagged_df = (
        flag_contaminated(docs, benchmark)
        .filter("contaminated")
        .select("doc_id", "n_windows")
    )
    assert collect_sorted_rows(flagged_df) == [(None, 1), (3, 1), (3, 1), (5, 1)]


def test_handles_empty_inputs_and_null_item_ids(spark, benchmark):
    docs = documents(spark, [(1, SHORT_QUESTION)])
    assert flag_contaminated(docs.limit(0), benchmark).collect() == []
    assert collect_sorted_rows(flag_contaminated(docs, benchmark.limit(0))) == [
        (1, False, [], 0, 0)
    ]
    null_id_benchmark_df = create_small_dataframe(
        spark, [(None, SHORT_QUESTION)], "item_id long, text string"
    )
    assert collect_sorted_rows(flag_contaminated(docs, null_id_benchmark_df)) == [
        (1, True, [], 1, 0)
    ]
