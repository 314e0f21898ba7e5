"""Pack documents into training sequences, preserving order and choosing minimum-cost cut points."""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lastknown.llm.batches import (
    lengths_to_offsets,
    group_batches_by_key,
    cache_per_worker,
    iter_text_batches,
    concat_ranges,
    encode_utf8,
)
from lastknown.llm.sentence_tokens import EncodedTexts, load_encoder
from lastknown.llm.vocabularies import read_vocabulary

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Documents are range-partitioned into sections that are packed in parallel. The bounds come from a sample of the keys.
DOCUMENTS_PER_SECTION = 1_000
MAX_SECTIONS = 50_000
SAMPLES_PER_SECTION = 8

# A task optimises cuts over chunks of about this many bytes. Each chunk ends its last sequence early.
STRETCH_BYTES = 2**22


@dataclass(frozen=True)
class CutCosts:
    """Penalty for each type of cut, in tokens of padding. Cuts between documents are free."""

    between_sentences: int = 32
    within_sentence: int = 128


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 4096,
    order_by: str | None = "doc_id",
    costs: CutCosts = CutCosts(),
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split the stream into sequences of at most ``window`` tokens.

    Returns one row for each piece of a document in a sequence: ``doc_id``, ``start`` (in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` as little-endian 32-bit integers.
    Sequence IDs increase with the sort order but are not consecutive. The cuts minimise padding plus ``costs``.

    ``order_by`` names an integer column. Nulls sort first and ties are broken by ``doc_id`` and text, so the result is
    independent of partitioning. With ``None``, each partition is packed in its existing row order, without a shuffle.

    A null or empty text is encoded as just ``end_id``. Long texts span multiple sequences and are never truncated.
    Duplicate rows are all packed, a null ``doc_id`` is preserved, other columns are ignored, and empty input
    produces no pieces.
    """
    if window < 1 or min(costs.between_sentences, costs.within_sentence) < 0:
        raise ValueError("the window must be positive, and costs must not be negative")
    get_encoder = cache_per_worker(
        documents.sparkSession, load_encoder, read_vocabulary(tokenizer)
    )

    def pack_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for section, section_batches in group_batches_by_key(batches, "section"):
            next_sequence_id = section << 32
            for chunk in _rebatch_by_bytes(section_batches):
                stream = _build_token_stream(chunk["text"], get_encoder(), end_id)
                positions, penalties = _find_candidate_cuts(stream, window, costs)
                cuts = np.array(
                    find_optimal_cuts(positions.tolist(), penalties.tolist(), window)
                )
                yield _build_pieces_batch(
                    chunk["doc_id"].combine_chunks(), stream, cuts, next_sequence_id
                )
                next_sequence_id += len(cuts) - 1

    return _partition_into_sections(documents, order_by).mapInArrow(
        pack_sections, PIECES_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``window`` unless their length is a power of two, which already batches well.
    """
    sorted_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(sorted_ids, lit(b""), lambda a, b: concat(a, b)).alias("ids"),
    )
    padded = rpad("ids", 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Select minimum-cost cuts at most ``window`` apart from sorted positions, including the first and the last.

    Padding is the total size of all windows minus the fixed token count, so a cut costs one window plus its penalty,
    and its best predecessor is the cheapest cut within a window. A monotonic queue finds that in constant time.
    """
    cost = [0] * len(positions)
    previous = [0] * len(positions)
    candidates = deque([0])
    for i in range(1, len(positions)):
        while positions[i] - positions[candidates[0]] > window:
            candidates.popleft()
        previous[i] = best = candidates[0]
        cost[i] = total = cost[best] + window + penalties[i]
        while cost[candidates[-1]] >= total:
            candidates.pop()
        candidates.append(i)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(previous[path[-1]])
    return [positions[i] for i in reversed(path)]


def _partition_into_sections(documents: DataFrame, order_by: str | None) -> DataFrame:
    columns = col("doc_id").cast("long").alias("doc_id"), encode_utf8("text").alias(
        "text"
    )
    if order_by is None:
        return documents.select(spark_partition_id().alias("section"), *columns)
    rows = documents.select(col(order_by).cast("long").alias("key"), *columns)
    sectioned = rows.withColumn(
        "section", _bisect_right(col("key"), _sample_section_bounds(rows.select("key")))
    )
    return (
        sectioned.repartition("section")
        .sortWithinPartitions("key", "doc_id", "text")
        .drop("key")
    )


def _sample_section_bounds(keys: DataFrame) -> list[int]:
    """Return the lower bound of every section except the first, from a bounded, deterministic sample."""
    section_rows = max(DOCUMENTS_PER_SECTION, keys.count() / MAX_SECTIONS)
    sampled = keys.dropna().filter(
        pmod(xxhash64("key"), math.ceil(section_rows / SAMPLES_PER_SECTION)) == 0
    )
    sample = sorted(
        sampled.distinct()
        .limit(2 * SAMPLES_PER_SECTION * MAX_SECTIONS)
        .toArrow()["key"]
        .to_pylist()
    )
    return sample[SAMPLES_PER_SECTION : -SAMPLES_PER_SECTION // 2 : SAMPLES_PER_SECTION]


def _bisect_right(key: Column, bounds: list[int]) -> Column:
    """Count the sorted bounds that are less than or equal to ``key``, using binary search."""
    bounds_array = from_json(lit(str(bounds)), "array<long>")
    steps = lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return when(get(bounds_array, count + step - 1) <= key, count + step).otherwise(
            count
        )

    return aggregate(steps, lit(0), advance)


def _rebatch_by_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a section's rows by cumulative byte size, independently of the input Arrow batch boundaries."""
    pending, total_bytes = [], 0
    for batch in batches:
        # Add a per-row overhead, since even an empty text uses memory.
        offsets = total_bytes + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 16
        )
        start, total_bytes = 0, offsets[-1]
        for stop in (np.flatnonzero(np.diff(offsets // STRETCH_BYTES)) + 1).tolist():
            yield pa.Table.from_batches([*pending, batch[start:stop]])
            pending, start = [], stop
        if start < len(batch):
            pending.append(batch[start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _build_token_stream(
    texts: pa.ChunkedArray, encode: Callable[[list[bytes]], EncodedTexts], end_id: int
) -> EncodedTexts:
    """Concatenate the texts' token IDs, appending ``end_id`` to each text as part of its last sentence."""
    parts, offset = [], 0
    for ids, text_ends, sentence_ends in map(encode, iter_text_batches(texts)):
        shifted_text_ends = offset + text_ends + np.arange(1, len(text_ends) + 1)
        shifted_sentence_ends = (
            offset + sentence_ends + np.searchsorted(text_ends, sentence_ends, "right")
        )
        parts.append(
            (
                np.insert(ids, text_ends, end_id),
                shifted_text_ends,
                shifted_sentence_ends,
            )
        )
        offset += len(ids) + len(text_ends)
    return EncodedTexts(*map(np.concatenate, zip(*parts)))


def _find_candidate_cuts(
    stream: EncodedTexts, window: int, costs: CutCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return cut positions and penalties: document and sentence ends, plus evenly spaced points in long sentences."""
    penalty = np.full(len(stream.ids) + 1, -1, np.int32)
    penalty[stream.sentence_ends] = costs.between_sentences
    penalty[stream.text_ends] = penalty[0] = 0
    boundaries = np.flatnonzero(penalty >= 0)
    step = max(window // 256, 1)
    lengths = np.diff(boundaries)
    num_cuts = np.where(
        lengths > min(costs.within_sentence, window), (lengths - 1) // step, 0
    )
    penalty[
        np.repeat(boundaries[:-1], num_cuts)
        + step * concat_ranges(np.ones_like(num_cuts), num_cuts)
    ] = costs.within_sentence
    positions = np.flatnonzero(penalty >= 0)
    return positions, penalty[positions]


def _build_pieces_batch(
    doc_ids: pa.Array, stream: EncodedTexts, cuts: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    doc_bounds = np.concatenate([[0], stream.text_ends])
    piece_bounds = np.union1d(doc_bounds, cuts)
    starts = piece_bounds[:-1]
    doc_idx = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_idx = np.searchsorted(cuts, starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer((4 * piece_bounds).astype(np.int32)),
        pa.py_buffer(stream.ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
