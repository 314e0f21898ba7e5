from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastknown.llm import packing, sentence_tokens
from lastknown.llm.packing import (
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from lastknown.llm.sentence_tokens import WordEncoder, load_encoder
from lastknown.llm.vocabularies import read_vocabulary
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain_tokens import TOKENIZERS, reference_token_ids

WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def collect_in_order(pieces_df):
    return pieces_df.orderBy("sequence_id", "offset").collect()


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]

    def cost(cuts):
        lengths = [end - start for start, end in pairwise(cuts)]
        penalty = sum(penalties[positions.index(cut)] for cut in cuts)
        return (
            sum(10 - length for length in lengths) + penalty
            if max(lengths) <= 10
            else float("inf")
        )

    candidate_cuts = (
        [0, *inner, positions[-1]]
        for count in range(len(steps))
        for inner in combinations(positions[1:-1], count)
    )
    assert cost(find_optimal_cuts(positions, penalties, 10)) == min(
        map(cost, candidate_cuts)
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_packing_preserves_all_tokens_in_order_with_little_padding(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 9_000),
        "endless " * 3_000,
        *(generate_text(seed, 10 * seed) for seed in range(30)),
    ]
    rows = [
        (None, "no ID"),
        *enumerate(texts),
        (99, "twice"),
        (99, "twice"),
        (99, "z shares the ID"),
    ]
    pieces = collect_in_order(
        pack_documents(
            with_conflicting_columns(documents(spark, rows[::-1]), "key", "section"),
            name,
            EOS_TOKEN_ID,
            1024,
        )
    )
    expected = [[*reference_token_ids(name, text), EOS_TOKEN_ID] for _, text in rows]
    assert [token_id for piece in pieces for token_id in unpack_token_ids(piece)] == [
        token_id for ids in expected for token_id in ids
    ]
    doc_token_counts = [
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    ]
    assert doc_token_counts == [
        (doc_id, len(ids)) for (doc_id, _), ids in zip(rows, expected)
    ]
    assert all(
        current.start == (previous.start + previous.length) % previous.doc_tokens
        for previous, current in pairwise(pieces)
    )
    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, length = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and length <= 1024
    assert sum(map(len, expected)) > 0.95 * 1024 * len(sequences)


def test_cuts_prefer_document_boundaries_then_sentence_boundaries(spark):
    rows = [(1, "a a a. a a a."), (2, "a a a. a a a. a a a. a a a.")]
    pieces_df = pack_documents(
        documents(spark, rows), WORD_TOKENIZER, EOS_TOKEN_ID, window=11
    )
    assert [piece[:3] for piece in collect_in_order(pieces_df)] == [
        (1, 0, 9),
        (2, 0, 8),
        (2, 8, 9),
    ]
    padded = (
        build_padded_sequences(pieces_df, pad_id=7, window=11)
        .orderBy("sequence_id")
        .collect()
    )
    assert [len(unpack_token_ids(row)) for row in padded] == [
        11,
        8,
        11,
    ] and unpack_token_ids(padded[0])[-3:] == [EOS_TOKEN_ID, 7, 7]


def test_order_across_sections_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SECTION", 40)
    monkeypatch.setattr(packing, "STRETCH_BYTES", 2_000)
    df = documents(
        spark,
        [(seed * 10**15 - 10**17, generate_text(seed, 30)) for seed in range(200)],
    )
    single_partition, multi_partition = (
        collect_in_order(
            pack_documents(
                df.repartition(num_partitions), WORD_TOKENIZER, EOS_TOKEN_ID, 256
            )
        )
        for num_partitions in (1, 5)
    )
    assert (
        single_partition == multi_partition
        and len({piece.sequence_id >> 32 for piece in single_partition}) > 2
    )
    assert [piece.doc_id for piece in single_partition] == sorted(
        piece.doc_id for piece in single_partition
    )


def test_preserves_input_order_without_sort_key(spark):
    df = documents(spark, [(3, "c"), (1, "a"), (3, "c")]).coalesce(1)
    assert [
        piece.doc_id
        for piece in collect_in_order(
            pack_documents(df, WORD_TOKENIZER, EOS_TOKEN_ID, order_by=None)
        )
    ] == [3, 1, 3]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(documents(spark, []), WORD_TOKENIZER, EOS_TOKEN_ID).collect()
        == []
    )


def test_word_encoder_matches_reference_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(sentence_tokens, "MEMORY_SLOT_BITS", 4)
    monkeypatch.setattr(sentence_tokens, "MEMORY_IDS", 64)
    encode = load_encoder(read_vocabulary(WORD_TOKENIZER))
    assert isinstance(encode, WordEncoder)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.text()
            | st.text("aΣ's ~\ń\x1c\x85.")
            | st.sampled_from(EDGE_CASE_TEXTS[1:]),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        encoded = encode([text.encode() for text in texts])
        expected = [reference_token_ids(WORD_TOKENIZER, text) for text in texts]
        assert [
            ids.tolist() for ids in np.split(encoded.ids, encoded.text_ends[:-1])
        ] == expected

    assert_matches_reference()
