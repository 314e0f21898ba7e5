"""Train a toxicity classifier on labelled documents and score a corpus."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, length, xxhash64

from lastknown.llm.batches import map_texts, encode_utf8
from lastknown.llm.subword_model import SubwordModel
from lastknown.session import union_by_name


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 3_000,
    max_bytes: int = 12 * 2**20,
) -> SubwordModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``), using only their text.

    Training uses a deterministic stratified sample: per label, at most ``max_examples`` full texts totalling at most
    ``max_bytes``. Class weights restore the original label distribution. Only the sampled IDs are broadcast, so the
    corpus is scanned once and not shuffled.

    Null labels and IDs are ignored, null texts are treated as empty, and rows are deduplicated. An ID with both labels
    is an example of each. Unless both labels occur, the model always predicts the positive rate (0 without labels).
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter(col("toxic").isin(0, 1))
        .distinct()
    )
    positive_rate = valid_labels.agg(avg("toxic")).first()[0] or 0.0
    sample_key = xxhash64("doc_id")
    sampled = union_by_name(
        valid_labels.filter(col("toxic") == label)
        .orderBy(sample_key)
        .limit(max_examples)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", encode_utf8("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    running_window = (
        Window.partitionBy("toxic")
        .orderBy(sample_key, "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_limits = (F.sum(length("text")).over(running_window) <= max_bytes) & (
        count("*").over(running_window) <= max_examples
    )
    examples = (
        texts.filter(length("text") <= max_bytes)
        .distinct()
        .withColumn("fits", within_limits)
        .filter("fits")
    )
    table = examples.toArrow().sort_by(
        [(name, "ascending") for name in ("doc_id", "toxic", "text")]
    )
    return SubwordModel.fit(
        table["text"].to_pylist(),
        np.array(table["toxic"].to_pylist(), np.intp),
        positive_rate,
    )


def score_toxicity(
    documents: DataFrame, model: SubwordModel, text: str = "text"
) -> DataFrame:
    """Add ``toxicity``: the probability, from 0 to 1, that the whole text is toxic.

    A null or empty text gets the model's baseline score. Long texts are processed in bounded chunks. No shuffle is
    performed: duplicate rows are preserved, and empty input gives empty output. An existing ``toxicity`` is replaced.
    """
    return documents.withColumn("toxicity", _toxicity_score(text, model))


def drop_toxic(
    documents: DataFrame, model: SubwordModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold, with their columns unchanged."""
    return documents.filter(_toxicity_score(text, model) < threshold)


def _toxicity_score(text: str, model: SubwordModel) -> Column:
    return map_texts(text, model.probabilities, "double")
