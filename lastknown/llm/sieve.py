"""Filter documents by ID, using a Bloom filter to avoid shuffling the text of non-matching rows."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# IDs per 64-bit word of the filter, which gives a false positive rate of about 2%.
IDS_PER_WORD = 6

# Cap the number of words to bound the broadcast size. Additional IDs raise the false positive rate,
# and above MAX_IDS_PER_WORD the filter is saturated, so only the exact join runs.
MAX_WORDS = 2**22
MAX_IDS_PER_WORD = 24


class DocIdBloomFilter:
    """Bloom filter over a materialized table's ``doc_id`` values. An exact join resolves false positives."""

    def __init__(self, ids: DataFrame):
        self._ids = ids.select(col("doc_id").alias("id"))
        num_ids = ids.count()
        self._words = min(max(math.ceil(num_ids / IDS_PER_WORD), 1), MAX_WORDS)
        self._is_full = num_ids > MAX_IDS_PER_WORD * self._words
        word_idx, mask = self._place(col("id"))
        self._filter = broadcast(
            self._ids.groupBy(word_idx.alias("word")).agg(bit_or(mask).alias("bits"))
        )

    def only(self, documents: DataFrame) -> DataFrame:
        """Return the documents whose ``doc_id`` is in the ID set (semi join)."""
        return self._joined(
            documents if self._is_full else self._sifted(documents, "left_semi"),
            "left_semi",
        )

    def without(self, documents: DataFrame) -> DataFrame:
        """Return the documents whose ``doc_id`` is not in the ID set (anti join)."""
        if self._is_full:
            return self._joined(documents, "left_anti")
        false_positives = self._joined(
            self._sifted(documents, "left_semi"), "left_anti"
        )
        return self._sifted(documents, "left_anti").union(false_positives)

    def _joined(self, documents: DataFrame, how: str) -> DataFrame:
        return documents.join(self._ids, documents["doc_id"] == self._ids["id"], how)

    def _sifted(self, documents: DataFrame, how: str) -> DataFrame:
        word_idx, mask = self._place(documents["doc_id"].cast("long"))
        might_contain = (self._filter["word"] == word_idx) & (
            self._filter["bits"].bitwiseAND(mask) == mask
        )
        return documents.join(self._filter, might_contain, how)

    def _place(self, doc_id: Column) -> tuple[Column, Column]:
        """Return an ID's word index and the mask of its four bits. Only the low six bits of a shift amount are used."""
        one = lit(1).cast("long")
        bits = [
            call_function("shiftleft", one, shiftright(F.hash(doc_id), 6 * i))
            for i in range(4)
        ]
        return pmod(xxhash64(doc_id), self._words), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )
