"""Exact token counts for texts of any length, computed by merging overlapping chunks at shared token boundaries."""

import numpy as np
from pyspark.sql import DataFrame

from lastknown.llm.batches import map_texts, cache_per_worker
from lastknown.llm.vocabularies import Vocabulary, load_vocabulary, read_vocabulary

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
    text: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the full text's token count using the ``tokenizer`` file, without adding special tokens.

    Tokenizers need hundreds of bytes of memory per character, so texts are encoded ``chunk`` characters at a time;
    see ``tokenize_in_chunks``. The count does not depend on ``chunk`` or ``overlap``.

    A null or empty text has zero tokens. No shuffle is performed: duplicate rows are preserved, and empty input gives
    empty output. An existing ``n_tokens`` column is replaced.
    """
    if min(chunk, overlap) < 1:
        raise ValueError("chunk and overlap must be positive")
    get_vocabulary = cache_per_worker(
        documents.sparkSession, load_vocabulary, read_vocabulary(tokenizer)
    )

    def count_text_tokens(encoded: bytes) -> int:
        decoded = encoded.decode(errors="replace")
        if len(decoded) <= chunk:
            return len(get_vocabulary().ids(decoded))
        return sum(
            map(len, tokenize_in_chunks(get_vocabulary(), decoded, chunk, overlap))
        )

    return documents.withColumn(
        "n_tokens",
        map_texts(text, lambda texts: [*map(count_text_tokens, texts)], "bigint"),
    )


def tokenize_in_chunks(
    vocabulary: Vocabulary,
    text: str,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> list[np.ndarray]:
    """Tokenize a text in chunks and return its tokens as consecutive arrays.

    Each chunk starts ``overlap`` characters before the end of the encoded prefix, and is merged at a splice point
    shared by both encodings. If there is none, the overlap doubles, at worst back to the start of the text. The chunk
    then grows as well, which keeps the total work linear.
    """
    parts = [vocabulary.tokens(text[:chunk])]
    encoded_end, current_overlap = chunk, overlap
    while encoded_end < len(text):
        start = max(encoded_end - current_overlap, 0)
        stop = encoded_end + max(chunk, current_overlap)
        next_tokens = vocabulary.tokens(text[start:stop])
        next_tokens["end"] += start
        if start == 0:
            parts = [next_tokens]
            encoded_end = stop
            current_overlap = overlap
            continue
        while len(parts) > 1 and not (len(parts[-1]) and parts[-1]["end"][0] <= start):
            parts[-2:] = [np.concatenate(parts[-2:])]
        # Leave a margin at both chunk boundaries, where a special token may be truncated.
        splice_point = _find_splice_point(
            parts[-1],
            next_tokens,
            start + vocabulary.longest_token,
            encoded_end - vocabulary.longest_token,
        )
        if splice_point is None:
            current_overlap = 2 * current_overlap + 1
        else:
            parts[-1:] = [
                parts[-1][: splice_point[0] + 1],
                next_tokens[splice_point[1] + 1 :],
            ]
            encoded_end, current_overlap = stop, overlap
    return parts


def _find_splice_point(
    left: np.ndarray, right: np.ndarray, low: int, high: int
) -> tuple[int, int] | None:
    """Return each encoding's index of a shared ``is_seam`` token ending between ``low`` and ``high``, or None."""

    def index_splice_points(tokens: np.ndarray) -> dict[tuple, int]:
        indices = np.flatnonzero(
            tokens["is_seam"] & (tokens["end"] > low) & (tokens["end"] < high)
        )
        return dict(zip(tokens[indices].tolist(), indices.tolist()))

    right_indices = index_splice_points(right)
    shared = [
        (index, right_indices[token])
        for token, index in index_splice_points(left).items()
        if token in right_indices
    ]
    return shared[len(shared) // 2] if shared else None
