"""Test the suffix array and line deduplication against brute-force comparison of all suffixes."""

import random
from collections import Counter, defaultdict
from os.path import commonprefix

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    make_documents_df,
    read_document_texts,
    with_colliding_columns,
)
from zonetrail.llm.lines import MIN_CHARACTERS, remove_repeated_lines
from zonetrail.llm.queries import line_dedup
from zonetrail.llm.suffix_array import find_longest_previous_matches, build_suffix_array


def expected_rows(rows, min_lines=1, min_characters=MIN_CHARACTERS) -> Counter:
    seen_suffixes, results = defaultdict(list), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_positions = [] if text is None else text.split("\n"), set()
        for pos, line in enumerate(lines):
            run = max(
                (commonprefix([lines[pos:], suffix]) for suffix in seen_suffixes[line]),
                key=len,
                default=[],
            )
            if (
                len(run) >= min_lines
                and len("".join("".join(run).split())) >= min_characters
            ):
                removed_positions.update(range(pos, pos + len(run)))
            seen_suffixes[line].append(lines[pos:])
        deduped_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduped_text,
            len(lines),
            len(removed_positions),
        )
    return Counter(results[row] for row in rows)


def summary(rows) -> Counter:
    return Counter(
        (row["doc_id"], row["text"], row["n_lines"], row["n_removed"]) for row in rows
    )


def test_suffix_array_and_longest_previous_matches_equal_brute_force(spark):
    rng = random.Random(3)
    sequences = [rng.choices([5, 7, 9], k=rng.randint(1, 40)) for _ in range(25)]
    sequences += [
        [5] * 150,
        [5, 7] * 33,
        sum(sequences[:6], []),
        [*sum(sequences[:5], []), 1],
        sequences[0],
    ]
    suffixes = {
        1_000 * seq_id + offset: seq[offset:]
        for seq_id, seq in enumerate(sequences)
        for offset in range(len(seq))
    }
    rows = [
        (pos, suffix[0], len(suffix), len(sequences[pos // 1_000]))
        for pos, suffix in suffixes.items()
    ]
    suffix_array_df, count = build_suffix_array(
        spark.createDataFrame(
            rows, "position long, symbol long, remaining int, length int"
        )
    )

    def lcp_length(left_pos: int, right_pos: int) -> int:
        return len(commonprefix([suffixes.get(left_pos, []), suffixes[right_pos]]))

    order = sorted(suffixes, key=lambda pos: (suffixes[pos], pos))
    expected = [
        (rank, pos, lcp_length(prev_pos, pos))
        for rank, (prev_pos, pos) in enumerate(zip([-1, *order], order))
    ]
    assert (
        sorted(suffix_array_df.select("rank", "position", "shared").collect())
        == expected
    )

    match_lengths = {
        pos: max(
            (lcp_length(prev_pos, pos) for prev_pos in suffixes if prev_pos < pos),
            default=0,
        )
        for pos in suffixes
    }
    for block_rows in (3, 50):
        matches = find_longest_previous_matches(
            suffix_array_df, count, block_rows
        ).collect()
        assert sorted(matches) == [pair for pair in match_lengths.items() if pair[1]]


def test_query_matches_brute_force(spark, small_dir):
    assert summary(line_dedup(spark, small_dir).collect()) == expected_rows(
        read_document_texts(small_dir)
    )


def test_short_lines_are_removed_only_within_duplicate_runs(spark):
    rows = [
        (2, "one\ntwo\nthree\nown\ntwo\n\n"),
        (1, "one\ntwo\nthree\n\n"),
        (3, "two\nthree\nown"),
    ]
    result_rows = (
        remove_repeated_lines(
            make_documents_df(spark, rows), min_lines=2, min_characters=5
        )
        .orderBy("doc_id")
        .collect()
    )
    assert summary(result_rows) == expected_rows(rows, 2, 5)
    assert [(row.text, row.removed_runs) for row in result_rows[1:]] == [
        ("own\ntwo\n\n", [(0, 3)]),
        ("", [(0, 3)]),
    ]


def test_deduplicates_short_footer_between_unique_lines_and_keeps_blank_lines(spark):
    texts = [
        f"top {n}\nAll rights reserved.\nmiddle {n}\n*\nbottom {n}\n\n \t\nend {n}"
        for n in range(3)
    ]
    result_rows = (
        remove_repeated_lines(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    deduped_texts = [f"top {n}\nmiddle {n}\nbottom {n}\n\n \t\nend {n}" for n in (1, 2)]
    assert [row.text for row in result_rows] == [texts[0], *deduped_texts]


def test_edge_case_rows(spark):
    docs = with_colliding_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "n_lines", "removed_runs"
    )
    assert summary(
        collect_and_check_columns(remove_repeated_lines(docs))
    ) == expected_rows(EDGE_CASE_ROWS)


def test_heavily_repeated_line_is_kept_once(spark):
    (row,) = remove_repeated_lines(
        make_documents_df(spark, ["\n".join(["again and again"] * 20_000)])
    ).collect()
    assert (row.text, row.removed_runs) == ("again and again", [(1, 20_000)])


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
