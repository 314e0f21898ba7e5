"""Predefined corpus jobs with production settings. Each reads a full table and reports on every row.

Jobs that can be expressed in SQL have an equivalent DuckDB query in ``<job>.sql`` next to this module.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from lastknown.llm.chat import ChatTemplate, format_chats, extract_loss_text
from lastknown.llm.corpus import read_table
from lastknown.llm.embedding_dedup import group_near_duplicate_vectors
from lastknown.llm.line_dedup import remove_repeated_lines
from lastknown.llm.minhash_dedup import MinHashConfig, group_near_duplicates
from lastknown.llm.mixing import mix_sources
from lastknown.llm.packing import pack_documents
from lastknown.llm.secret_scan import PATTERN_KINDS, find_secrets
from lastknown.llm.token_counts import count_tokens
from lastknown.llm.top_k import search_top_k
from lastknown.llm.toxicity import fit_toxicity, score_toxicity
from lastknown.llm.vectors import quantize_vector

CONTEXT_TOKENS = 4096
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents using cyclic source weights (1, 2, 3, 1, ...) and report the words sampled from each."""
    report = mix_sources(
        read_table(spark, data_dir, "documents"), cycling_weight
    ).report()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return report.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def cycling_weight(source: Column) -> Column:
    """Assign the weights 1, 2, 3 round-robin to sources sorted by code point, nulls last."""
    return (row_number().over(Window.orderBy(source.asc_nulls_last())) - 1) % 3 + 1


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches.

    A known pattern's span covers the full match, so an assignment's span runs from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_vector_groups(
    spark: SparkSession, data_dir: str, cosine: float = 0.93
) -> DataFrame:
    """Group near-duplicate embeddings within each label and mark one per group as kept."""
    return group_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), cosine, within="label"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str = COUNTING_TOKENIZER
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed line numbers."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
    )


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations and return digests of the turns and loss text parsed back from the formatted output."""
    formatted = col("formatted")
    parsed_turns = template.parse(formatted)
    serialized_turns = transform(
        parsed_turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed_part = struct(
        col("part").isNull().alias("is_last"),
        "part",
        serialized_turns.alias("turns"),
        extract_loss_text(formatted, col("loss_spans"), template).alias("loss"),
    )
    chats = format_chats(turns, template).groupBy("conv_id")
    chats = chats.agg(
        sort_array(collect_list(parsed_part)).alias("parts"),
        F.sum(length(formatted)).alias("chars"),
    )
    all_turns = flatten("parts.turns")
    loss_text = concat_ws("", "parts.loss")
    return chats.select(
        "conv_id",
        size(all_turns).cast("long").alias("n_turns"),
        sha2(concat_ws("", all_turns), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        col("chars").alias("formatted_chars"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by their five-word shingles and mark one per group as kept."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(threshold)
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` inner-product neighbors of every ``query_every``-th embedding, quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize_vector(col("embedding"), 256)
    )
    return search_top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a 25% holdout (``held_out``) and score every document."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = col("toxicity")
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack all documents in ID order into context-length sequences and return the chunks with their checksums."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        END_OF_DOCUMENT,
        CONTEXT_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def sql_definition(job: str) -> str:
    """Return a job's equivalent SQL query, which expects views named after the input tables."""
    return Path(__file__).with_name(f"{job}.sql").read_text(encoding="utf-8")
