"""Vectorized word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from collections.abc import Sequence

import numpy as np
import xxhash

from lastknown.llm.batches import lengths_to_offsets

# Words of up to this many bytes use vectorized hashing, eight bytes at a time.
SHORT_WORD_BYTES = 32

_LOW_BYTES = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._joined = b"\n".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(self._joined, np.uint8)
        is_whitespace = (self.data == ord(" ")) | (
            (self.data >= ord("\t")) & (self.data <= ord("\r"))
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        return [
            self._joined[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        uint64_view = np.ndarray(
            len(self._joined) - 7, "<u8", self._joined, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        pending = np.arange(len(lengths))
        for offset in range(0, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled(pending)), np.uint64
        )
        return hashes
