"""Tests for benchmark decontamination. All questions are synthetic."""

import pytest

from plumeworks.llm.corpus import read_table
from plumeworks.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    find_window_matches,
)
from plumeworks.llm.jobs import contaminated_documents
from plumeworks.llm.templates import NAME, NUMBER, UNIT, with_templates
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, get_physical_plan, table, collect_sorted_rows

QUESTION_TEMPLATE = (
    "{0} buys {3} {5} of flour and gives {1} {4} {5} for baking. "
    "How many of the {3} {6} does {2} still have?"
)
QUESTION = QUESTION_TEMPLATE.format("Ann", "Ben", "Ann", 12, 5, "kg", "kg")
NUMERIC_TEXT = " ".join(str(3 * n) for n in range(20))
STORY = generate_text("story", 40)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "name the largest moon of saturn"),
    (3, NUMERIC_TEXT),
]
BENCHMARK_ITEMS += [(None, STORY), (5, "yes it is"), (6, None), (7, "")]
REPEATED_PHRASE = generate_text("refrain", 8)
BENCHMARK_ITEMS += [
    (8, f"{REPEATED_PHRASE} {generate_text('verse', 10)} {REPEATED_PHRASE}")
]

VERBATIM, REFILLED, CLEAN = False, True, None
CASES = {
    "as it is": (QUESTION, VERBATIM),
    "lower case": (QUESTION.lower(), VERBATIM),
    "upper case": (QUESTION.upper(), VERBATIM),
    "other punctuation": (QUESTION.replace(" ", " -\n"), VERBATIM),
    "other values": (
        QUESTION_TEMPLATE.format("Zoë", "Li", "Zoë", "1,500", "one", "pounds", "pound"),
        REFILLED,
    ),
    "names swapped": (
        QUESTION_TEMPLATE.format("Ben", "Ann", "Ben", 12, 5, "kg", "kg"),
        REFILLED,
    ),
    "asks about another": (
        QUESTION_TEMPLATE.format("Zoë", "Li", "Li", 9, 2, "g", "g"),
        CLEAN,
    ),
    "one person only": (
        QUESTION_TEMPLATE.format("Li", "Li", "Li", 9, 2, "g", "g"),
        CLEAN,
    ),
    "units disagree": (
        QUESTION_TEMPLATE.format("Zoë", "Li", "Zoë", 9, 2, "g", "miles"),
        CLEAN,
    ),
    "short item": ("Name the largest moon of saturn!".lower(), VERBATIM),
    "part of a short item": ("the largest moon of saturn", CLEAN),
    "too short to tell": ("yes it is", CLEAN),
    "the same figures": (NUMERIC_TEXT, VERBATIM),
    "other figures": (" ".join(str(7 * n + 1) for n in range(20)), CLEAN),
    "thirteen words": (" ".join(STORY.split()[9:22]), VERBATIM),
    "twelve words": (" ".join(STORY.split()[9:21]), CLEAN),
    "a phrase that an item repeats": (REPEATED_PHRASE, CLEAN),
    "an item that repeats a phrase": (BENCHMARK_ITEMS[-1][1], VERBATIM),
    "interrupted": (
        " ".join([*STORY.split()[:10], "um", *STORY.split()[10:20]]),
        VERBATIM,
    ),
}


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(table(spark, "item_id long, text string", rows))


@pytest.fixture(scope="module")
def outcomes(shuffling_spark):
    texts = [
        f"{generate_text(name, 30)} {text} {generate_text(text, 30)}"
        for name, (text, _) in CASES.items()
    ]
    docs_df = documents(shuffling_spark, enumerate(texts))
    flagged_df = flag_contaminated(docs_df, benchmark(shuffling_spark))
    results = collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "reparameterised"
    )
    return dict(zip(CASES, results, strict=True))


@pytest.mark.parametrize("case", CASES)
def test_classifies_passage_contamination(outcomes, case):
    expected = CASES[case][1]
    assert outcomes[case][1:] == (expected is not CLEAN, expected)


def test_templates_assign_slot_types(spark):
    text = "If Ann pays $3.50 for two km, NASA won't."
    [(words, codes)] = collect_sorted_rows(
        with_templates(documents(spark, [(1, text)]))
    )
    assert words == "if ann pays $ 3.50 for two km nasa won t".split()
    assert [max(code, 0) for code in codes] == [
        0,
        NAME,
        0,
        UNIT,
        NUMBER,
        0,
        NUMBER,
        UNIT,
        0,
        0,
        0,
    ]


def test_handles_null_empty_duplicate_and_long_documents(spark):
    two_item_text = (
        f"{generate_text(1, 100_000)} {'1,' * 20_000} {STORY} {QUESTION} {QUESTION}"
    )
    rows = [
        (None, STORY),
        (1, None),
        (2, ""),
        (3, two_item_text),
        (3, two_item_text),
        (3, "clean"),
        (None, "clean"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    flagged_df = flag_contaminated(docs_df, benchmark(spark))
    assert collect_sorted_rows(flagged_df, "doc_id", "n_items", "matched_words") == [
        (None, 0, None),
        (None, 1, 40),
        (1, 0, None),
        (2, 0, None),
        (3, 0, None),
        (3, 2, 40),
        (3, 2, 40),
    ]
    assert_conflicting_columns_preserved(flagged_df)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "clean"),
    ]


def test_common_phrase_does_not_cause_join_fanout(spark):
    phrase = generate_text("stock phrase", 10)
    items_df = benchmark(
        spark, [(n, f"{phrase} {generate_text(n, 20)}") for n in range(100)]
    )
    clean_rows = [(n, f"{phrase} {generate_text(-n, 20)}") for n in range(1, 200)]
    docs_df = documents(spark, [(0, f"{phrase} {generate_text(7, 20)}"), *clean_rows])
    assert set(
        collect_sorted_rows(find_window_matches(docs_df, items_df), "doc_id")
    ) == {(0,)}
    assert collect_sorted_rows(
        find_leaks(docs_df, items_df), "doc_id", "item_id", "matched_words"
    ) == [(0, 7, 30)]


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(documents(spark, [(1, STORY)]), benchmark(spark, [])).count()
        == 1
    )
    assert flag_contaminated(documents(spark, []), benchmark(spark)).count() == 0


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark):
    plan = get_physical_plan(
        find_leaks(documents(spark, [(1, STORY)]), benchmark(spark))
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_job_flags_exactly_the_documents_with_ngram_overlap(spark):
    def get_ngrams(text):
        words = text.lower().replace(".", " ").replace(",", " ").split()
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    input_dir = data_dir("sf0.01")
    items = collect_sorted_rows(read_table(spark, input_dir, "benchmark"), "text")
    benchmark_ngrams = set().union(*(get_ngrams(text) for (text,) in items))
    doc_rows = collect_sorted_rows(
        read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(get_ngrams(text)))
        for doc_id, text in doc_rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            contaminated_documents(spark, input_dir), "doc_id", "contaminated"
        )
        == expected
    )
