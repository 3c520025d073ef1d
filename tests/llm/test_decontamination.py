import re

import pytest

from hypsomap.llm import decontamination
from hypsomap.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    flag_contamination,
)
from hypsomap.llm.queries import benchmark_contamination
from tests.support.tables import read_rows

# These benchmark questions are synthetic.
TEMPLATE = "{0} walks {2} {4} to the lake where {1} waits. Then {5} and {1} row {3} {4}. How far has {6} come in all?"
QUESTION = TEMPLATE.format("Alice", "Bob", 3, "1,200", "miles", "Alice", "Alice")
REWORDED = TEMPLATE.format("Noor", "Émile", "seven", 2.5, "km", "Noor", "Noor")
INCONSISTENT = TEMPLATE.format("Noor", "Émile", 7, 2, "km", "Tariq", "Yuki")
MULTI_TOKEN_VALUES = TEMPLATE.format(
    "Mary Jane",
    "Jean-Luc Roy",
    "twenty-five",
    "1 1/2",
    "km/h",
    "Mary Jane",
    "Mary Jane",
)
REPEATED_NAME = TEMPLATE.format("Noor", "Noor", 7, 2, "km", "Noor", "Noor")


@pytest.fixture
def benchmark(spark):
    items = [
        (7, QUESTION),
        (9, QUESTION),
        (2, "why is the sky blue?"),
        (3, None),
        (4, ""),
        (5, "1 2 3 4 5 6 7 8 9"),
    ]
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("size", ["small", "large"])
def test_flags_copies_and_consistent_reparameterisations(
    request, documents, benchmark, size
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    cases = {
        f"Homework:\n{QUESTION}\nDue soon.": ([7], False),
        QUESTION.upper().replace(" ", " | "): ([7], False),
        QUESTION.lower(): ([7], False),
        QUESTION[:68]: ([7], False),
        f"{'filler words ' * 20000}{REWORDED} {REWORDED.replace('Noor', 'Ada')}": (
            [7],
            True,
        ),
        "So why is the sky blue, then?": ([2], False),
        MULTI_TOKEN_VALUES: ([7], True),
        f"Homework: {MULTI_TOKEN_VALUES}": ([7], True),
        f"Homework: {REWORDED}": ([7], True),
        MULTI_TOKEN_VALUES.replace("has Mary Jane", "has Mary Ann"): ([], False),
        INCONSISTENT: ([], False),
        REPEATED_NAME: ([], False),
        "Alice walks 3 miles to the lake where nobody waits.": ([], False),
        "9 8 7 6 5 4 3 2 1": ([], False),
        "7 " * 200_000: ([], False),
        "": ([], False),
        None: ([], False),
    }
    flags = flag_contamination(documents(*cases), benchmark).orderBy("doc_id").collect()
    assert [(row.item_ids, row.reparameterised) for row in flags] == list(
        cases.values()
    )
    assert all(
        row.contaminated == bool(row.item_ids) == (row.coverage > 0) for row in flags
    )


def test_passage_reports_token_span_and_slot_consistency(documents, benchmark):
    passages = find_benchmark_passages(
        documents(f"so here {INCONSISTENT}"), benchmark
    ).filter("coverage = 1")
    assert passages.select(
        "first_token", "last_token", "consistent", "leaked"
    ).collect() == [(2, 25, False, False)]


@pytest.fixture
def n_judged(monkeypatch):
    """Record the number of excerpt-to-family alignments evaluated by each search."""
    counts = []
    best_per_span = decontamination._best_per_span

    def spy_best_per_span(passages):
        counts.append(passages.count())
        return best_per_span(passages)

    monkeypatch.setattr(decontamination, "_best_per_span", spy_best_per_span)
    return counts


def number_to_word(number: int) -> str:
    return "q" + "".join("abcdefghij"[int(digit)] for digit in str(number))


def test_prefix_shared_by_items_and_documents_is_evaluated_once_per_item(
    spark, documents, n_judged
):
    prefix = "read the question below with care and pick the best of the answers that follow it"
    items = [
        (number, f"{prefix} {f'{number_to_word(number)} ' * 6}")
        for number in range(100)
    ]
    docs = documents(
        *(
            f"{'filler ' * number}{prefix} {number_to_word(number)}x"
            for number in range(300)
        ),
        items[42][1],
    )
    flags = flag_contamination(
        docs, spark.createDataFrame(items, "item_id long, text string")
    )
    assert [row.item_ids for row in flags.orderBy("doc_id").collect()] == [
        [0]
    ] * 300 + [[0, 42]]
    assert n_judged == [2 * len(items)]


def test_items_with_same_template_are_evaluated_as_one_family(
    spark, documents, n_judged
):
    def make_question(number):
        name = number_to_word(number).title()
        return TEMPLATE.format(name, "Bob", number, number + 1, "km", name, name)

    items = spark.createDataFrame(
        [(number, make_question(number)) for number in range(5, 105)],
        "item_id long, text string",
    )
    flags = flag_contamination(
        documents(*map(make_question, range(200)), make_question(77).lower()), items
    )
    expected = [([5], not 5 <= number < 105) for number in [*range(200), 77]]
    assert (
        flags.orderBy("doc_id").select("item_ids", "reparameterised").collect()
        == expected
    )
    assert n_judged == [len(expected)]


def test_drop_contaminated_preserves_extra_columns_and_duplicate_clean_rows(
    documents, benchmark
):
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (1, "clean"),
        (1, "clean"),
        (None, QUESTION),
        (None, None),
    ]
    clean_rows = (
        drop_contaminated(documents(*rows, leaks="mine", coverage="mine"), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert clean_rows == [
        (None, None, "mine", "mine"),
        *[(1, "clean", "mine", "mine")] * 2,
    ]


def test_empty_tables(documents, benchmark):
    assert drop_contaminated(documents(QUESTION), benchmark.limit(0)).count() == 1
    assert flag_contamination(documents(), benchmark).count() == 0


def test_sample_matches_substring_search(spark, sample_tables):
    def normalise_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalise_text, read_rows(sample_tables, "benchmark")))
    texts = {
        row["doc_id"]: normalise_text(row)
        for row in read_rows(sample_tables, "documents")
    }
    flagged = (
        benchmark_contamination(spark, sample_tables).filter("contaminated").collect()
    )
    assert {row.doc_id for row in flagged} == {
        doc_id for doc_id, text in texts.items() if any(i in text for i in items)
    }
