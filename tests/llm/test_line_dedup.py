import random

import pytest

from lastknown.llm.line_dedup import RunThreshold, remove_repeated_lines
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    with_conflicting_columns,
)


def brute_force(texts, threshold):
    seen = set()
    for text in texts:
        lines = text.split("\n")
        non_blank_lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        removed = set()
        for start in range(len(non_blank_lines)):
            for stop in range(start + 1, len(non_blank_lines) + 1):
                line_numbers, run = zip(*non_blank_lines[start:stop])
                if run in seen and (
                    len(run) >= threshold.lines or sum(map(len, run)) >= threshold.chars
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        yield "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        ), sorted(removed)


@pytest.mark.parametrize(
    "long_run", [RunThreshold(), RunThreshold(1), RunThreshold(4, 12)]
)
def test_winnowing_matches_brute_force(spark, long_run):
    rng = random.Random(1)
    lines = [*"abcdefg", " a\r", "", " ", "h" * 5, "i" * 8, "j" * 120, "k" * 200]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(150)]
    cleaned_df = remove_repeated_lines(
        documents(spark, enumerate(texts)), long_run
    ).orderBy("doc_id")
    assert cleaned_df.select("text", "removed_lines").collect() == list(
        brute_force(texts, long_run)
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    long_text = "\n".join(f"line {line_no}" for line_no in range(30_000))
    cases = [
        (None, "a\nb\nc", "a\nb\nc"),
        (1, "new\na\n\nb\nc\nend", "new\nend"),
        (2, "a\nb\nother", "a\nb\nother"),
        (3, "a\nb\nc", ""),
        (4, "x\ny\nz", "x\ny\nz"),
        (4, "x\ny\nz", "x\ny\nz"),
        (4, "same ID\na\nb\nc", "same ID"),
        (5, "\n".join(["echo"] * 5_000), "echo"),
        (6, long_text, long_text),
        (7, f"{long_text}\nmine", "mine"),
        *((10 + i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    input_df = documents(spark, cases, "expected string")
    cleaned_df = remove_repeated_lines(
        with_conflicting_columns(
            input_df, "document", "row", "removed", "removed_lines"
        )
    )
    assert cleaned_df.columns == [
        *input_df.columns,
        "document",
        "row",
        "removed",
        "removed_lines",
    ]
    assert [(row.text == row.expected, row.row) for row in cleaned_df.collect()] == [
        (True, "clutter")
    ] * len(cases)
    assert not uses_python_udf(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
