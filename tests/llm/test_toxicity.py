"""The insults, misspellings and labels in this module are synthetic test data."""

import random

import numpy as np
import pytest

from lastknown.llm import subword_model
from lastknown.llm.subword_model import SubwordModel, hash_subwords
from lastknown.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from lastknown.session import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["blockhead", "nincompoop", "dunderwhelp"]


def generate_toxic_text(seed, insults=INSULTS):
    return " ".join(
        [generate_text(seed, 100), *random.Random(seed).choices(insults, k=3)]
    )


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    doc_rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 100))
        for n in range(300)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(302)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (2, 7),
    ]
    return documents(
        spark, [*doc_rows, doc_rows[0], (301, None), (None, "no ID")]
    ), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(
        with_conflicting_columns(examples[0], "toxic", "fits"),
        with_conflicting_columns(examples[1], "text"),
    )


def test_model_generalizes_to_unseen_texts_and_misspellings(model):
    def score_texts(texts):
        return model.probabilities([text.encode() for text in texts])

    assert score_texts(generate_text(seed, 100) for seed in range(500, 600)).max() < 0.1
    assert (
        score_texts(generate_toxic_text(seed) for seed in range(500, 600)).min() > 0.9
    )
    assert (
        score_texts(
            generate_toxic_text(seed, ["BLOCKHEAAD", "nincompooop", "dunderwhelpp"])
            for seed in range(500, 600)
        ).min()
        > 0.3
    )


def test_handles_edge_case_long_and_duplicate_rows_with_conflicting_columns(
    spark, model
):
    text_with_toxic_suffix = " ".join([generate_text(1, 50_000), *INSULTS * 600])
    source_df = with_conflicting_columns(
        documents(
            spark,
            [
                (None, text)
                for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, text_with_toxic_suffix]
            ],
        ),
        "toxicity",
    )
    *clean_scores, toxic_score = (
        row.toxicity for row in score_toxicity(source_df, model).collect()
    )
    assert all(0 <= score < 0.1 for score in clean_scores) and 0.9 < toxic_score <= 1
    assert drop_toxic(source_df, model, 0.3).collect() == source_df.collect()[:-1]


def test_training_sample_is_bounded_and_independent_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.setattr(
        SubwordModel,
        "fit",
        lambda texts, targets, prior: (texts, targets.tolist(), prior),
    )
    texts, targets, prior = fit_toxicity(*examples, max_examples=20)
    assert fit_toxicity(*(df.repartition(5) for df in examples), max_examples=20) == (
        texts,
        targets,
        prior,
    )
    assert (
        15 < targets.count(1) <= 20
        and 15 < targets.count(0) <= 20
        and prior == pytest.approx(61 / 302)
    )
    assert 4_000 < sum(map(len, fit_toxicity(*examples, max_bytes=3_000)[0])) <= 6_000


@pytest.mark.parametrize(
    "marks, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(1, 0), (2, 1)], 0.5)]
)
def test_scores_fall_back_to_class_prior_with_insufficient_training_data(
    spark, marks, score
):
    df = documents(spark, [(1, "some text"), (2, None)])
    fitted_model = fit_toxicity(df, labels(spark, marks))
    assert [
        row.toxicity for row in score_toxicity(df, fitted_model).collect()
    ] == pytest.approx([score] * 2, abs=0.45)
    assert score_toxicity(documents(spark, []), fitted_model).collect() == []


def test_chunked_hashing_does_not_drop_or_duplicate_ngrams(monkeypatch):
    text = generate_text(0, 200).encode()
    expected = sorted(np.concatenate([*hash_subwords(text)]))
    for chunk_size in (1, 7, 64):
        monkeypatch.setattr(subword_model, "CHARS_AT_ONCE", chunk_size)
        assert sorted(np.concatenate([*hash_subwords(text)])) == expected
    assert len(np.concatenate([*hash_subwords(b"abc, d")])) == 3 + 2 + 1 + 1
