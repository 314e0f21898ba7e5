"""Batch-encode texts into token IDs with sentence boundaries."""

import re
from itertools import chain
from typing import NamedTuple

import numpy as np

from lastknown.llm.batches import lengths_to_offsets, concat_ranges
from lastknown.llm.token_counts import tokenize_in_chunks
from lastknown.llm.vocabularies import Vocabulary, WordVocabulary, load_vocabulary
from lastknown.llm.words import Words

# A sentence ends after a word with one of these trailing punctuation marks, or at a line break.
SENTENCE_MARKS = ".!?"
LINE_BREAKS = "\r\n"

# Each worker caches up to 2 million words and 4 million token IDs, using about 50 MB.
MEMORY_SLOT_BITS = 21
MEMORY_IDS = 2**22

# Uncached words are tokenized in batches of this size, joined by the separator.
WORDS_PER_CALL = 256
SEPARATOR = "~"


class EncodedTexts(NamedTuple):
    """Concatenated token IDs for a batch of texts, with the exclusive end offset of each text and sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


class TextEncoder:
    """General-purpose encoder that works with any tokenizer."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._sentence_end = re.compile(
            rf"[{SENTENCE_MARKS}](?=\s)|\S(?=[{LINE_BREAKS}])", re.ASCII
        )

    def __call__(self, texts: list[bytes]) -> EncodedTexts:
        ids, sentence_ends, offset = [], [], 0
        for text in (raw.decode(errors="replace") for raw in texts):
            tokens = np.concatenate(tokenize_in_chunks(self._vocabulary, text))
            char_ends = [match.end() for match in self._sentence_end.finditer(text)]
            sentence_ends.append(
                offset + np.searchsorted(tokens["end"], char_ends, "right")
            )
            ids.append(tokens["id"])
            offset += len(tokens)
        return EncodedTexts(
            np.concatenate(ids),
            lengths_to_offsets([*map(len, ids)])[1:],
            np.concatenate(sentence_ends),
        )


class WordEncoder:
    """Caching encoder for tokenizers that discard whitespace and so encode each word independently of its context.

    Most words in a text have been seen before, so token IDs are cached by the word's 64-bit hash and only cache misses
    are sent to the tokenizer.
    """

    def __init__(self, vocabulary: WordVocabulary):
        self._vocabulary = vocabulary
        (self._divider,) = vocabulary.ids(SEPARATOR)
        self._slots = np.zeros(
            2**MEMORY_SLOT_BITS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids = np.empty(MEMORY_IDS, np.int32)
        self._used = 0

    @staticmethod
    def suits(vocabulary: Vocabulary) -> bool:
        if not isinstance(vocabulary, WordVocabulary) or re.search(
            r"\s", "".join(vocabulary.special_tokens)
        ):
            return False
        probe = " It's  (not)\tthe\n\n2nd\r\nof\vthe\f3. "
        per_word_ids = [*chain.from_iterable(map(vocabulary.ids, probe.split()))]
        return (
            vocabulary.ids(probe) == per_word_ids
            and len(vocabulary.ids(SEPARATOR)) == 1
        )

    def __call__(self, texts: list[bytes]) -> EncodedTexts:
        words = Words(texts)
        entries = self._look_up(words)
        offsets = lengths_to_offsets(entries["count"])
        ends_sentence = np.isin(words.data[words.ends - 1], [*SENTENCE_MARKS.encode()])
        ends_sentence |= np.isin(words.data[words.ends], [*LINE_BREAKS.encode()])
        ids = self._ids[concat_ranges(entries["start"], entries["count"])]
        return EncodedTexts(ids, offsets[words.bounds[1:]], offsets[1:][ends_sentence])

    def _look_up(self, words: Words) -> np.ndarray:
        if self._used > 0.9 * MEMORY_IDS:
            self._slots["hash"], self._used = 0, 0
        hashes = words.hashes()
        slots = (hashes >> (64 - MEMORY_SLOT_BITS)).astype(np.intp)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        if len(misses):
            new_hashes, first_idx, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            new_entries = self._learn(new_hashes, words.spelled(misses[first_idx]))
            self._slots[slots[misses[first_idx]]] = new_entries
            entries[misses] = new_entries[inverse]
        return entries

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        batches = [
            self._encode(words[i : i + WORDS_PER_CALL])
            for i in range(0, len(words), WORDS_PER_CALL)
        ]
        ids, counts = map(np.concatenate, zip(*batches))
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        entries = np.empty(len(words), self._slots.dtype)
        entries["hash"], entries["start"], entries["count"] = (
            hashes,
            start + lengths_to_offsets(counts)[:-1],
            counts,
        )
        return entries

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' concatenated token IDs and the token count of each word."""
        ids = np.array(
            self._vocabulary.ids(
                f" {SEPARATOR} ".encode().join(words).decode(errors="replace")
            ),
            np.int32,
        )
        if len(words) == 1:
            return ids, np.array([len(ids)])
        separator_idx = np.flatnonzero(ids == self._divider)
        if len(separator_idx) == len(words) - 1:
            return (
                np.delete(ids, separator_idx),
                np.diff(separator_idx, prepend=-1, append=len(ids)) - 1,
            )
        # A word contains the separator token itself, so split the batch and encode each half.
        halves = self._encode(words[: len(words) // 2]), self._encode(
            words[len(words) // 2 :]
        )
        return tuple(map(np.concatenate, zip(*halves)))


def load_encoder(file: tuple[str, bytes]) -> TextEncoder | WordEncoder:
    vocabulary = load_vocabulary(file)
    return (
        WordEncoder(vocabulary)
        if WordEncoder.suits(vocabulary)
        else TextEncoder(vocabulary)
    )
