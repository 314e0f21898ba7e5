"""Reference token IDs computed directly with the tokenizer libraries."""

import os
from functools import cache
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

TOKENIZERS = ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json")


@cache
def _load_encoder(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return _load_encoder(name)(text or "")
