"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lastknown.session import create_small_dataframe

SYLLABLES = "ka lo mi ne ru sa te vo pi du ñe ßa".split()

# Texts that tend to break tokenizers and offsets.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "one",
    "É́ 🦄 漢字。ΟΔΟΣ İ ﬁ\x00 a b c ▁ ~ x~ <s> <|endoftext|>",
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, word_count: int) -> str:
    separators = random.Random(seed).choices(
        [" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=word_count
    )
    return "".join(
        word + separator for word, separator in zip(words(seed, word_count), separators)
    ).strip()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return create_small_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: lit("clutter") for name in names})


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
