"""All credentials in this module are fake test data."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lastknown.llm.secret_scan import ALLOW_LIST, find_secrets, window_entropies
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

RANDOM_KEY = "q7Zp2Lx9Vb4Nw8Rt1Yk6Hs3Dm5"

CASES = {
    "🦄 é PassWord = 'hunter2x' ok": [("assign", "hunter2x")],
    "token=short api_key:": [],
    "toKen=kelvin-sign": [],
    'secret": "' + "0f" * 12: [("assign", "0f" * 12), ("hex", "0f" * 12)],
    "AKIA" + "EXAMPLE0" * 2 + " AKIASHORT": [("access", "AKIA" + "EXAMPLE0" * 2)],
    f"é {RANDOM_KEY}.": [("entropy_base64", RANDOM_KEY)],
    "z" * 200
    + RANDOM_KEY
    + "z" * 200: [("entropy_base64", "z" * 200 + RANDOM_KEY + "z" * 200)],
    "id 9F3A7C1E9B3D7A1C5E9F3B": [("entropy_hex", "9F3A7C1E9B3D7A1C5E9F3B")],
    "3f2b8c1e-9a4d-4e7f-b6c5-0d1e2f3a4b5c TheQuickBrownFoxJumpsOverLazyDogs sha256-"
    + RANDOM_KEY: [],
    generate_text(0, 200_000)
    + " passwd:at-the-very-end": [("assign", "at-the-very-end")],
    **dict.fromkeys(EDGE_CASE_TEXTS, []),
}


def spelled(df):
    return [
        (row.text, [(kind, row.text[start:end]) for kind, start, end in row.secrets])
        for row in df.collect()
    ]


def test_applies_patterns_entropy_and_allow_list_to_duplicate_and_edge_case_rows(spark):
    df = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*CASES, *CASES]]), "secrets", "kind"
    )
    assert spelled(find_secrets(df)) == [*CASES.items()] * 2


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    df = documents(spark, [(1, RANDOM_KEY), (2, f"token={RANDOM_KEY}")])
    findings = spelled(find_secrets(df, allow_list=[*ALLOW_LIST, "^q7Z"]))
    assert [spans for _, spans in findings] == [[], [("assign", RANDOM_KEY)]]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []


@given(st.text("abc0189", max_size=60).map(str.encode), st.integers(1, 25))
def test_incremental_entropies_match_full_recomputation(candidate, window_size):
    window_counts = [
        Counter(candidate[start : start + window_size])
        for start in range(len(candidate) - window_size + 1)
    ]
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(candidate, window_size)) == pytest.approx(
        expected, abs=1e-9
    )
