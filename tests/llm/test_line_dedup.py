import random
from os.path import commonprefix

from plumeworks.llm.corpus import read_table
from plumeworks.llm.jobs import documents_without_repeated_lines
from plumeworks.llm.line_dedup import cut_repeated_runs, drop_repeated_runs
from plumeworks.llm.suffix_array import (
    compute_lcp,
    find_longest_previous_matches,
    build_suffix_array,
)
from plumeworks.storage.workspace import open_workspace
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, sort_rows, records, table, collect_sorted_rows

_rng = random.Random(5)
SEQUENCES = [
    _rng.choices([-7, 0, 3], [5, 2, 1], k=_rng.randint(1, 25)) for _ in range(14)
]
SEQUENCES += [
    [3] * 21,
    [0, 3] * 9,
    SEQUENCES[2],
    SEQUENCES[3][2:],
    [*SEQUENCES[4], 9],
    [8],
]
SUFFIXES = {
    (sequence_id, offset): symbols[offset:]
    for sequence_id, symbols in enumerate(SEQUENCES)
    for offset in range(len(symbols))
}


def sequences(spark):
    return table(spark, "sequence long, symbols array<long>", enumerate(SEQUENCES))


def shared(one, other):
    return len(commonprefix([SUFFIXES[one], SUFFIXES[other]]))


def brute_force_line_dedup(rows, min_chars, min_lines):
    """Hash every run of consecutive lines and remove repeated runs that meet both size thresholds."""
    seen_hashes, results = set(), []
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines)):
            run_hash, n_chars = None, -1
            for stop in range(start + 1, len(lines) + 1):
                run_hash = hash((run_hash, lines[stop - 1].strip()))
                n_chars += len(lines[stop - 1].strip()) + 1
                if (
                    run_hash in seen_hashes
                    and n_chars >= min_chars
                    and stop - start >= min_lines
                ):
                    duplicate_indices.update(range(start, stop))
                seen_hashes.add(run_hash)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in duplicate_indices
        )
        results.append((doc_id, deduped_text, len(duplicate_indices)))
    return results


def test_suffix_array_is_sorted_with_correct_lcp(shuffling_spark):
    with open_workspace(shuffling_spark) as workspace:
        suffix_array_df, n_suffixes = build_suffix_array(
            sequences(shuffling_spark), workspace
        )
        actual = collect_sorted_rows(
            compute_lcp(suffix_array_df, sequences(shuffling_spark))
        )
    suffix_order = [(sequence_id, offset) for _, sequence_id, offset, _ in actual]
    assert [rank for rank, *_ in actual] == list(range(n_suffixes))
    assert sorted(suffix_order) == sorted(SUFFIXES)
    assert [SUFFIXES[suffix] for suffix in suffix_order] == sorted(SUFFIXES.values())
    assert [lcp for *_, lcp in actual] == [
        0,
        *map(shared, suffix_order, suffix_order[1:]),
    ]


def test_finds_longest_previous_matches_across_block_boundaries(spark):
    with open_workspace(spark) as workspace:
        actual = collect_sorted_rows(
            find_longest_previous_matches(sequences(spark), workspace, block_size=4)
        )
    expected_lengths = {
        suffix: max(
            (shared(suffix, other) for other in SUFFIXES if other < suffix), default=0
        )
        for suffix in SUFFIXES
    }
    assert actual == [
        (*suffix, length) for suffix, length in expected_lengths.items() if length
    ]


def test_random_documents_match_brute_force(shuffling_spark):
    rng = random.Random(8)
    lines = ["a", "bb", "c" * 9, "d" * 30]
    texts = [
        "\n".join(rng.choices([*lines, f"only {n}"], k=n % 23 + 1)) for n in range(80)
    ]
    rows = [(rng.randrange(-(2**62), 2**62), text) for text in texts]
    rows += [(n, rows[20][1]) for n in range(40)]
    deduped_df = cut_repeated_runs(
        documents(shuffling_spark, rows), min_chars=14, min_lines=3
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force_line_dedup(rows, 14, 3)


def test_handles_edge_case_rows_and_reports_removed_spans(spark):
    line_a = generate_text(1, 10)
    line_b = generate_text(2, 10)
    long_line = generate_text(3, 100_000)
    cases = [
        (None, f"{line_a}\n{line_b}", f"{line_a}\n{line_b}", []),
        (1, None, None, []),
        (2, "", "", []),
        (
            3,
            f"top\n{line_a}\n{line_b}\n{long_line}",
            f"top\n{line_a}\n{line_b}\n{long_line}",
            [],
        ),
        (
            3,
            f"top\n{line_a}\n{line_b}\n{long_line}",
            f"top\n{line_a}\n{line_b}\n{long_line}",
            [],
        ),
        (4, f"new\n\n  {line_a}\r\n \n{line_b}\n\nlast", "new\n\n\nlast", [(2, 3)]),
        (4, f"{line_a}\nalone too short", f"{line_a}\nalone too short", []),
        (5, f"{long_line}\nown\n{line_a}\n{line_b}", "own", [(0, 1), (2, 2)]),
        (6, f"{line_b}\n{long_line}", "", [(0, 2)]),
    ]
    docs_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    deduped_df = cut_repeated_runs(docs_df)
    actual = [
        (
            row["doc_id"],
            row["text"],
            [tuple(span.values()) for span in row["removed_spans"]],
        )
        for row in records(deduped_df)
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, text, spans) for doc_id, _, text, spans in cases
    )
    assert_conflicting_columns_preserved(deduped_df)

    with_length_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    filtered_df = drop_repeated_runs(with_length_df)
    assert filtered_df.dtypes == with_length_df.dtypes
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, _, text, _ in cases
    ]
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "n_chars") == sort_rows(
        expected[:-1]
    )


def test_empty_input_returns_no_rows(spark):
    assert cut_repeated_runs(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    rows = collect_sorted_rows(
        read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    deduped_df = documents_without_repeated_lines(spark, input_dir)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force_line_dedup(rows, 100, 1)
