from functools import cache
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastknown.llm.token_counts import count_tokens, tokenize_in_chunks
from lastknown.llm.vocabularies import load_vocabulary, read_vocabulary
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain_tokens import TOKENIZERS, reference_token_ids

FRAGMENTS = [
    *"a e ' l s 1 . é ́ 🦄 漢 ▁ İ the we'll <|endoftext|> </s>".split(),
    " ",
    "\n",
    " " * 19,
    "a" * 37,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=30, max_size=150).map("".join)


@cache
def vocabulary(name):
    return load_vocabulary(read_vocabulary(name))


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None)
@given(TEXTS, st.integers(1, 90), st.integers(1, 50))
def test_chunked_tokenization_matches_reference(name, text, chunk_size, overlap):
    tokens = np.concatenate(
        tokenize_in_chunks(vocabulary(name), text, chunk_size, overlap)
    )
    assert tokens["id"].tolist() == reference_token_ids(name, text)


def get_chunk_lengths(name, text):
    with patch.object(
        vocabulary(name), "tokens", wraps=vocabulary(name).tokens
    ) as tokens_spy:
        assert np.concatenate(tokenize_in_chunks(vocabulary(name), text, 500, 100))[
            "id"
        ].tolist() == reference_token_ids(name, text)
    return [len(call.args[0]) for call in tokens_spy.call_args_list]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_prose_is_tokenized_in_bounded_chunks(name):
    assert max(get_chunk_lengths(name, generate_text(1, 5_000))) == 600


@pytest.mark.parametrize("name", TOKENIZERS)
def test_overlap_grows_for_very_long_word_at_linear_cost(name):
    text = f"{generate_text(1, 300)} b{'a' * 50_000} {generate_text(2, 300)}"
    lengths = get_chunk_lengths(name, text)
    assert max(lengths) > 600 and sum(lengths) < 20 * len(text)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_tokens_in_edge_case_long_and_duplicate_rows(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(3, 40_000), "one"]
    counts_df = count_tokens(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in texts]), "n_tokens"
        ),
        name,
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(reference_token_ids(name, text)) for text in texts
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), TOKENIZERS[0]).collect() == []
