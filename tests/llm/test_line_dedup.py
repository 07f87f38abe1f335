"""Test winnowing-based line deduplication against a brute-force search for repeated runs of lines."""

import random
from itertools import combinations_with_replacement

from epilake.llm import queries
from epilake.llm.line_dedup import delete_repeated_runs
from tests.llm.corpus import documents, read_source_rows, generate_text
from tests.support import assert_same_rows, to_tuples


def content(text: str) -> list[tuple[int, str]]:
    return [
        (line_num, line.strip())
        for line_num, line in enumerate(text.split("\n"))
        if line.strip()
    ]


def find_repeated_lines(rows: list[tuple], min_words: int) -> set:
    """Return ``(doc_id, line_num)`` for each line in a previously seen run of at least ``min_words`` words."""
    seen_runs, repeated_lines = set(), set()
    for doc_id, text in sorted(rows):
        lines = content(text)
        word_counts = [len(line.split()) for _, line in lines]
        for first, last in combinations_with_replacement(range(len(lines)), 2):
            if sum(word_counts[first : last + 1]) >= min_words:
                line_nums, run = zip(*lines[first : last + 1])
                if run in seen_runs:
                    repeated_lines.update((doc_id, line_num) for line_num in line_nums)
                seen_runs.add(run)
    return repeated_lines


def check(input_rows: list[tuple], result_rows: list[tuple], min_words: int) -> None:
    texts, deleted_lines = dict(input_rows), set()
    assert sorted(row[0] for row in result_rows) == sorted(texts)
    for doc_id, text, deleted_line_nums in result_rows:
        assert text == "\n".join(
            line
            for line_num, line in enumerate(texts[doc_id].split("\n"))
            if line_num not in deleted_line_nums
        )
        deleted_lines.update(
            (doc_id, line_num)
            for line_num, _ in content(texts[doc_id])
            if line_num in deleted_line_nums
        )
    assert deleted_lines and deleted_lines == find_repeated_lines(input_rows, min_words)


def test_matches_brute_force_on_source_documents(spark, data_dir):
    result_rows = to_tuples(
        queries.deduplicated_lines(spark, data_dir).drop("n_deleted_lines")
    )
    check(read_source_rows(data_dir, "documents", "doc_id", "text"), result_rows, 50)


def test_finds_all_repeated_runs_among_frequent_lines(spark):
    rng = random.Random(0)
    lines = [generate_text(i, 1 + i % 5) for i in range(14)] + [
        "",
        " \t",
        generate_text("long", 12),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(150)
    ]
    deduped_df = delete_repeated_runs(documents(spark, rows), min_words=8).select(
        "doc_id", "text", "deleted_lines"
    )
    check(rows, to_tuples(deduped_df), 8)


def test_handles_edge_cases(spark):
    passage = [generate_text(("passage", i), 18) for i in range(4)]
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        (1, "\n".join(["one", *passage, "end"]), "\n".join(["one", *passage, "end"])),
        (2, "two\n\n  " + "\r\n\n".join([*passage, "end"]) + "\nown", "two\n\nown"),
        (3, "\n".join(passage[:2]), "\n".join(passage[:2])),
        (4, "\n".join(passage), ""),
        (4, "\n".join(passage), ""),
        (4, "another text", "another text"),
        (5, generate_text(5, 50), generate_text(5, 50)),
        (5, generate_text(5, 50), generate_text(5, 50)),
        (6, f"{long_text}\n{generate_text(5, 50)}", long_text),
        (7, "\n".join(["buy now"] * 5000), "buy now"),
        (8, None, None),
        (9, "", ""),
        (None, generate_text(5, 50), generate_text(5, 50)),
    ]
    docs_df = documents(spark, [case[:2] for case in cases]).selectExpr(
        "1 AS deleted_lines", "*"
    )
    deduped_df = delete_repeated_runs(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(doc_id, expected) for doc_id, _, expected in cases],
    )


def test_handles_empty_input(spark):
    assert delete_repeated_runs(documents(spark, [])).isEmpty()
