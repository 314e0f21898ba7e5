"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Every stage processes texts without truncation, returns an empty result for empty input, and drops input columns not in
``DOCUMENT_COLUMNS``. Nulls in ``lang``, ``source`` and ``n_chars`` are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from lastknown.llm import jobs
from lastknown.llm.corpus import read_table
from lastknown.llm.frames import scratch_space
from lastknown.llm.line_dedup import remove_repeated_lines
from lastknown.llm.minhash_dedup import drop_near_duplicates
from lastknown.llm.mixing import mix_sources
from lastknown.llm.packing import pack_documents
from lastknown.llm.toxicity import drop_toxic, fit_toxicity
from lastknown.sources.folders import create_work_folder
from lastknown.sources.tables import materialize_to_parquet

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``sf_dir`` and drop the documents it flags.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is scored as empty.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs.select(DOCUMENT_COLUMNS), model, jobs.TOXICITY_THRESHOLD)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank as a result.

    Texts that were already null or empty are kept. Null IDs sort first, and duplicate rows each get the same result.
    """
    is_changed = size("removed_lines") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    cleaned_df = remove_repeated_lines(docs).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates (at least 80% similarity on five-word shingles).

    All rows with the cluster's smallest ID are kept, as are rows with a null ID or no words.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight and return shuffled shards.

    Null is treated as a regular source or ID. Texts with no words are never sampled, and duplicate rows are sampled
    together.
    """
    return mix_sources(docs, jobs.cycling_weight).shards().select(DOCUMENT_COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents in their stored (shuffled) order and return the segments with their IDs.

    Every row is packed, including duplicates and null IDs. Null or empty text yields only the end-of-document token.
    """
    return pack_documents(
        docs,
        jobs.PACKING_TOKENIZER,
        jobs.END_OF_DOCUMENT,
        jobs.CONTEXT_TOKENS,
        order_by=None,
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("minhash_dedup", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output to the shared folder for the next stage.

    Stage outputs are retained. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_space():
            docs = materialize_to_parquet(
                stage(spark, docs, sf_dir), create_work_folder(spark, name)
            )
    return docs
