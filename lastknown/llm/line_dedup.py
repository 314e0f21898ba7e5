"""Delete runs of lines that the corpus has already shown, found by winnowing. Only built-in functions run."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lastknown.llm.frames import let, materialize, with_group_totals


@dataclass(frozen=True)
class RunThreshold:
    """A run of lines is long, and so worth deleting when it repeats, from this many lines or this many characters."""

    lines: int = 3
    chars: int = 200

    @property
    def reach(self) -> int:
        """How many lines a match is extended to. Matches of this length overlap along any longer one."""
        return max(self.lines, 2)

    def holds_for(self, run: Column) -> Column:
        chars = aggregate(run, lit(0), lambda total, line: total + line["chars"])
        return (size(run) >= self.lines) | (chars >= self.chars)


def remove_repeated_lines(
    documents: DataFrame, long_run: RunThreshold = RunThreshold()
) -> DataFrame:
    """Delete from ``text`` every line of a long run that began earlier: under a smaller ``doc_id``, or higher up.

    Adds ``removed_lines``, their ascending numbers from 0. Lines are compared by a 64-bit hash, without the blanks at
    their ends. Blank lines are passed over, and go only from inside a deleted run. A line's first occurrence stays.

    1. Winnow: the smallest hash in each shortest long run is a fingerprint. All copies of a long run therefore have
       a fingerprint at the same line (Schleimer et al., 2003).
    2. Join the positions that have the same fingerprint, and forget the fingerprints that occur once.
    3. Extend these matches line by line in both directions. Positions stay matched as long as their lines agree, so
       they split into ever smaller groups and never form pairs. A longer match is a chain of overlapping short ones.
    4. Delete all but the first run of each group. The texts are shuffled once, for this step.

    A null text stays null and an empty one empty; a text that loses all its lines becomes empty. A null ``doc_id``
    comes first. Texts that share an ID are ordered by their hash, and rows equal in both are one document: each gets
    the same result. Time is linear in a text's length. Other columns pass through, but for ``removed_lines``, and an
    empty table stays empty.
    """
    if min(long_run.lines, long_run.chars) < 1:
        raise ValueError("a long run needs at least one line and one character")
    document = struct("doc_id", xxhash64("text").alias("text_hash"))
    lines = split("text", "\n")
    hashed = materialize(
        documents.select(document.alias("document"), _hash_lines(lines).alias("lines")),
        "line-hashes",
    )

    fingerprints = hashed.select(
        "document", inline_outer(_fingerprints(col("lines"), long_run))
    )
    matches = _find_duplicates(
        fingerprints, "fingerprint", col("around")[col("before")]["number"]
    )
    runs = matches.select(
        "document", inline_outer(_extend_match(col("around"), col("before"), long_run))
    )
    repeats = _find_duplicates(
        materialize(runs, "line-runs"), "run_hash", col("first_line")
    )
    later = repeats.filter(col("place") != col("earliest"))
    deletions = (
        later.select(
            "document", explode(sequence("first_line", "last_line")).alias("number")
        )
        .groupBy("document")
        .agg(sort_array(collect_set("number")).alias("removed"))
    )

    whole_rows = documents.drop("removed_lines").select(
        document.alias("document"), struct("*").alias("row")
    )
    text = col("row.text")
    removed = col("removed")
    cleaned = when(removed.isNull(), text).otherwise(
        let(split(text, "\n"), lambda each: _remove_lines(each, removed))
    )
    row = (
        col("row")
        .withField("text", cleaned)
        .withField("removed_lines", coalesce(removed, array()))
    )
    return (
        whole_rows.join(deletions, "document", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _hash_lines(lines: Column) -> Column:
    """The (``number``, ``hash``, ``chars``) of each line that is not blank."""

    def described(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"),
            xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        )

    trimmed = transform(lines, lambda line: btrim(line, lit(" \t\r")))
    return F.filter(transform(trimmed, described), lambda line: line["chars"] > 0)


def _fingerprints(lines: Column, long_run: RunThreshold) -> Column:
    """Each selected hash, with the lines ``around`` it that a match can extend over, ``before`` of them above it."""

    def selected(_: Column, start: Column) -> Column:
        runs = [
            F.slice(lines, start + 1, length) for length in range(1, long_run.lines + 1)
        ]
        window = coalesce(*(when(long_run.holds_for(run), run["hash"]) for run in runs))
        return (
            start
            + let(
                window, lambda hashes: array_position(hashes, array_min(hashes))
            ).cast("int")
            - 1
        )

    def with_neighbours(at: Column) -> Column:
        before = least(at, lit(long_run.reach - 1))
        around = F.slice(lines, at - before + 1, before + long_run.reach)
        return struct(
            lines[at]["hash"].alias("fingerprint"),
            before.alias("before"),
            around.alias("around"),
        )

    return transform(
        array_distinct(array_compact(transform(lines, selected))), with_neighbours
    )


def _find_duplicates(rows: DataFrame, key: str, line: Column) -> DataFrame:
    """The rows whose key occurs at several places, each with its ``place`` and the ``earliest`` one."""
    placed = rows.withColumn("place", struct("document", line.alias("line"))).drop(
        "document"
    )
    matched = with_group_totals(
        placed,
        [key],
        "place",
        col("count") > 1,
        earliest=F.min("place"),
        count=count("*"),
    )
    return matched.withColumn("document", col("place.document"))


def _extend_match(around: Column, before: Column, long_run: RunThreshold) -> Column:
    """The long runs that a matched line grows into, by some lines upwards and some downwards."""
    runs = [
        when(
            (before >= up) & (before + down < size(around)),
            F.slice(around, before - up + 1, up + 1 + down),
        )
        for up in range(long_run.reach)
        for down in range(long_run.reach - up)
    ]

    def described(run: Column) -> Column:
        first = run[0]["number"]
        last = element_at(run, -1)["number"]
        return struct(
            xxhash64(run["hash"]).alias("run_hash"),
            first.alias("first_line"),
            last.alias("last_line"),
        )

    return transform(
        F.filter(array_compact(array(*runs)), long_run.holds_for), described
    )


def _remove_lines(lines: Column, removed: Column) -> Column:
    kept = array_except(sequence(lit(0), size(lines) - 1), removed)
    return array_join(transform(kept, lambda number: lines[number]), "\n")
