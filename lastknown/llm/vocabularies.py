"""A common interface to pretrained tokenizers, exposing token IDs, offsets and splice points for merging encodings."""

import os
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# ``end`` is a code point offset. Two encodings can be spliced after a shared token that has ``is_seam`` set in both.
TOKEN_DTYPE = np.dtype([("id", "i4"), ("end", "i8"), ("is_seam", "?")])


def read_vocabulary(path: str) -> tuple[str, bytes]:
    """Return a tokenizer file's name and content, which are shipped with tasks so executors need no local copy.

    A relative path is resolved against ``$TOKENIZER_DIR``.
    """
    return path, Path(os.environ.get("TOKENIZER_DIR", "."), path).read_bytes()


class SentencePieceVocabulary:
    """A tokenizer backed by a SentencePiece model.

    A token sequence is the byte-pair encoding of its text if and only if the same holds for every adjacent pair
    (Berglund and van der Merwe, 2023). Splicing two encodings at a shared token creates no new adjacent pairs, so
    every token is a splice point. No such proof holds for unigram models, which therefore have no splice points.
    """

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        self._widths = np.array(
            [self._width(piece_id) for piece_id in range(model.vocab_size())]
        )
        self.longest_token = int(self._widths.max())
        self._is_byte_pair = not self._ranks_encodings()
        probe = "  Á ﬁＡ\t\n\x01 "
        self._keeps_text = model.normalize(probe) == f" {probe}".replace(" ", "▁")

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text)

    def tokens(self, text: str) -> np.ndarray:
        if self._keeps_text and self._model.unk_id() not in (ids := self.ids(text)):
            # The pieces reproduce the text plus a leading space. Summing their widths is faster than offset mapping.
            return _build_token_array(
                ids,
                np.cumsum(self._widths[ids]) - 1,
                self._is_byte_pair & (self._widths[ids] > 0),
            )
        encoded = self._model.encode_as_offset_mapping(text)
        starts, ends = np.reshape(encoded["offsets"], (-1, 2)).T
        return _build_token_array(
            encoded["ids"], ends, self._is_byte_pair & (ends > starts)
        )

    def _width(self, piece_id: int) -> int:
        """Return the number of code points a piece covers. For byte pieces, only a character's leading byte counts."""
        piece = self._model.id_to_piece(piece_id)
        return (
            int(int(piece[1:-1], 16) & 0xC0 != 0x80)
            if self._model.is_byte(piece_id)
            else len(piece)
        )

    def _ranks_encodings(self) -> bool:
        try:
            return bool(self._model.nbest_encode("a", nbest_size=2))
        except RuntimeError:
            return False


class WordVocabulary:
    """A tokenizer backed by a Hugging Face ``tokenizers`` file.

    These split a text into words from left to right and encode each word independently. Two encodings that end a word
    at the same non-whitespace character match from there on, so that word's last token is a splice point.
    """

    def __init__(self, content: bytes):
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self.special_tokens = [
            token.content for token in self._model.get_added_tokens_decoder().values()
        ]
        # Pre-tokenizer patterns look ahead a few characters, e.g. for the contraction in "we'll".
        self.longest_token = max([4, *map(len, self.special_tokens)])

    def ids(self, text: str) -> list[int]:
        return self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def tokens(self, text: str) -> np.ndarray:
        encoded = self._model.encode(text, add_special_tokens=False)
        ends = [end for _, end in encoded.offsets]
        ends_in_non_space = np.array(
            [not text[end - 1].isspace() for end in ends], bool
        )
        return _build_token_array(
            encoded.ids,
            ends,
            ends_in_non_space & (np.diff(encoded.word_ids, append=-1) != 0),
        )


Vocabulary = SentencePieceVocabulary | WordVocabulary


def load_vocabulary(file: tuple[str, bytes]) -> Vocabulary:
    name, content = file
    return (
        SentencePieceVocabulary(content)
        if name.endswith(".model")
        else WordVocabulary(content)
    )


def _build_token_array(
    ids: list[int], ends: np.ndarray | list[int], is_splice_point: np.ndarray
) -> np.ndarray:
    tokens = np.empty(len(ids), TOKEN_DTYPE)
    tokens["id"], tokens["end"], tokens["is_seam"] = ids, ends, is_splice_point
    return tokens
