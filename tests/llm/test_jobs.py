"""Tests for the built-in corpus jobs and the pipeline on the sample tables."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lastknown.llm import jobs
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.made_up import documents, generate_text, with_conflicting_columns
from tests.llm.plain_tokens import reference_token_ids


@pytest.fixture(scope="module")
def corpus(sample_data):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def toxic(sample_data):
    return {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "job",
    "near_vector_groups deduplicated_lines near_duplicate_groups nearest_vectors".split(),
)
def test_job_matches_reference_sql(spark, sample_data, job):
    assert_matches_sql(
        getattr(jobs, job)(spark, sample_data),
        connect_duckdb(sample_data).sql(jobs.sql_definition(job)),
    )


def test_each_source_is_within_half_a_document_of_its_target(
    spark, sample_data, corpus
):
    rows = jobs.source_mix(spark, sample_data).collect()
    sizes = {
        doc_id: len(row["text"].encode().split()) for doc_id, row in corpus.items()
    }
    assert sorted(row[:2] for row in rows) == sorted(sizes.items()) and all(
        row.taken <= 3 * row.size for row in rows
    )
    targets, targets_per_weight = [], []
    for rank, source in enumerate(sorted({row["source"] for row in corpus.values()})):
        source_rows = [row for row in rows if corpus[row.doc_id]["source"] == source]
        ((size, target),) = {(row.source_size, row.target) for row in source_rows}
        assert size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        targets.append(target)
        targets_per_weight += [target / (rank % 3 + 1)] * (target < 3 * size)
    assert sum(targets) == pytest.approx(sum(sizes.values())) and min(
        targets_per_weight
    ) == pytest.approx(max(targets_per_weight))


def test_secret_spans_include_all_matches_of_known_patterns(spark, sample_data, corpus):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    patterns = {
        "assign": (assignment_pattern, 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rows = jobs.secret_spans(spark, sample_data).collect()
    assert len(rows) == len(corpus) and any(row.spans for row in rows)
    for row in rows:
        spans_by_kind = {
            kind: [
                match.span()
                for match in re.finditer(pattern, corpus[row.doc_id]["text"])
                if len(match[1]) >= min_length
            ]
            for kind, (pattern, min_length) in patterns.items()
        }
        spans = sorted(
            ((kind, *span) for kind in patterns for span in spans_by_kind[kind]),
            key=lambda span: span[1],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == (
            *map(len, spans_by_kind.values()),
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_secret_assignment_span_starts_at_key_and_requires_min_value_length(
    spark, tmp_path
):
    # These are fake credentials for testing.
    cases = [
        ("🦄 é PassWord = 'hunter2x' ok", (1, 0, 0), "assign:4:24"),
        ("password=12345 apikey:123456", (1, 0, 0), "assign:15:28"),
        ('token = "' + "0f" * 12 + '"', (1, 0, 1), "assign:0:33,hex:9:33"),
        ("my_secret:AKIA" + "EXAMPLE0" * 2, (1, 1, 0), "assign:3:30,access:10:30"),
        ("0f" * 12 + "api_key=token=abc", (1, 0, 1), "hex:0:25,assign:24:41"),
        (None, (0, 0, 0), ""),
    ]
    documents(spark, enumerate(text for text, _, _ in cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (n, *counts, sha256(spans.encode()).hexdigest(), spans)
        for n, (_, counts, spans) in enumerate(cases)
    ]
    assert sorted(jobs.secret_spans(spark, str(tmp_path)).collect()) == expected


def test_token_counts_match_reference_tokenizer(spark, sample_data, corpus):
    counts = {
        doc_id: len(reference_token_ids(jobs.COUNTING_TOKENIZER, row["text"]))
        for doc_id, row in corpus.items()
    }
    expected = [
        (n, len(corpus[n]["text"].encode()), count, count > 4096)
        for n, count in sorted(counts.items())
    ]
    assert sorted(jobs.document_tokens(spark, sample_data).collect()) == expected


def test_detects_toxicity_in_held_out_documents(spark, sample_data, corpus, toxic):
    rows = jobs.toxicity_scores(spark, sample_data).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in sorted(corpus)
    ]
    confusion = Counter(
        (toxic[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in toxic
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


def test_packing_covers_every_token_once_with_little_padding(
    spark, sample_data, corpus
):
    token_ids_by_doc = {
        n: np.array(
            [*reference_token_ids(jobs.PACKING_TOKENIZER, row["text"]), 2], "<u4"
        )
        for n, row in corpus.items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in (
        jobs.packed_pieces(spark, sample_data)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, sample_data, corpus, toxic, monkeypatch
):
    stage_inputs = []

    def spy_on(stage):
        return lambda session, docs_df, data_dir: stage_inputs.append(docs_df) or stage(
            session, docs_df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, sample_data)
    assert all(docs_df.dtypes == stage_inputs[0].dtypes for docs_df in stage_inputs)
    raw, non_toxic, line_deduped, doc_deduped, mixed = (
        docs_df.collect() for docs_df in stage_inputs
    )
    doc_ids_by_stage = [
        {row.doc_id for row in rows}
        for rows in (raw, non_toxic, line_deduped, doc_deduped, mixed)
    ]
    assert all(before > after for before, after in pairwise(doc_ids_by_stage))
    assert (
        np.mean(
            [
                (doc_id not in doc_ids_by_stage[1]) == label
                for doc_id, label in toxic.items()
            ]
        )
        > 0.98
    )
    assert any(len(row.text) < len(corpus[row.doc_id]["text"]) for row in line_deduped)
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert set(mixed) <= set(doc_deduped) <= set(line_deduped) and max(
        Counter(mixed).values()
    ) in (2, 3)
    packed = Counter(
        pieces_df.filter("start = 0").select("doc_id", "doc_tokens").collect()
    )
    assert packed == Counter(
        (row.doc_id, len(reference_token_ids(jobs.PACKING_TOKENIZER, row.text)) + 1)
        for row in mixed
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(None,) * 5, (1, "", None, None, 0), *[(2, "a b", None, None, None)] * 2]],
)
def test_pipeline_handles_empty_tables_nulls_and_duplicates(spark, tmp_path, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).selectExpr("*", "1 AS kept").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert [
        piece[:3] for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [(2, 0, 3)] * len(rows[2:])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_duplicates_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    texts = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "c d"),
        (3, "c d"),
        (4, generate_text(0, 50_000)),
    ]
    docs_df = documents(
        spark,
        [(*row, None, None, None) for row in texts],
        "lang string, source string, n_chars long",
    )
    docs_df.selectExpr("doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result_df = stage(
        spark,
        with_conflicting_columns(
            docs_df, "toxic", "removed_lines", "kept", "shard", "section"
        ),
        str(tmp_path),
    )
    if name == "packing":
        assert Counter(
            piece.doc_id for piece in result_df.filter("start = 0").collect()
        ) == Counter(n for n, _ in texts)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert Counter(result_df.collect()) == Counter(
            row for row in docs_df.collect() if row.text or name != "mixing"
        )
