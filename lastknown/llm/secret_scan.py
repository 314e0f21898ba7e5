"""Detect credentials in text using known patterns and Shannon entropy."""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lastknown.llm.batches import map_texts


class CharacterClass(NamedTuple):
    """Entropy rule: flag a run of ``characters`` if any ``window`` of it has at least ``min_bits`` per character."""

    kind: str
    characters: str
    window: int
    min_bits: float


# Largest alphabet first. 90% of random strings exactly one window long reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.8),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.5),
    CharacterClass("entropy_hex", "0-9a-fA-F", 20, 3.0),
)

# High-entropy false positives: words and names, UUIDs, placeholders, alphabets and file digests.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[+/_-])++$",
    r"^[A-Z_-]+$|^[a-z+/_-]+$",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i:example|placeholder|changeme|abcdefgh|01234567)",
    r"^sha(?:1|256|384|512)-",
)

# Known secret formats: (kind, regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in SECRET_PATTERNS)

SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"


def find_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column: an array of (``kind``, ``start``, ``end``) spans in code points, end-exclusive.

    Every match of a known pattern is reported. For an assignment, the span covers the value; with ``whole_matches``
    it starts at the name, such as ``password``. Only the value counts towards the minimum length. In addition, each
    run of a character class is a candidate. It is reported if a sliding window over it reaches the class's entropy
    threshold, unless it lies within a reported span or within a candidate that matches an ``allow_list`` pattern.

    Spans are sorted by start, with ties broken by pattern and class order. Null and empty texts have no spans. Texts
    are scanned in full, in linear time and row by row with no shuffle, so duplicate rows are preserved and empty input
    produces empty output. An existing ``secrets`` column is replaced.
    """
    scanner = _SecretScanner(classes, allow_list, whole_matches)
    spans = map_texts(text, lambda texts: [*map(scanner.spans, texts)], SPANS_SCHEMA)
    return documents.withColumn("secrets", spans)


def window_entropies(candidate: bytes, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, in constant time per step."""
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts = [0] * 256
    total = 0.0
    for i, incoming in enumerate(candidate):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if i + 1 >= window:
            yield (terms[window] - total) / window
            outgoing = candidate[i + 1 - window]
            total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            counts[outgoing] -= 1


class _SecretScanner:
    def __init__(
        self,
        classes: Sequence[CharacterClass],
        allow_list: Sequence[str],
        whole_matches: bool,
    ):
        self._whole_matches = whole_matches
        self._shapes = [
            (kind, re.compile(pattern.encode()), min_len)
            for kind, pattern, min_len in SECRET_PATTERNS
        ]
        self._classes = [
            (rule, re.compile(f"[{rule.characters}]{{{rule.window},}}".encode()))
            for rule in classes
        ]
        self._allowed = [re.compile(pattern.encode()) for pattern in allow_list]
        in_any_class = [
            any(re.match(f"[{rule.characters}]", chr(code)) for rule in classes)
            for code in range(256)
        ]
        self._class_marks = bytes(in_any_class)
        self._stretch = re.compile(
            b"\1" * min((rule.window for rule in classes), default=1) + b"+"
        )

    def spans(self, text: bytes) -> list[tuple[str, int, int]]:
        # Use one byte per code point so that offsets count code points. No pattern matches the replacement character.
        ascii_text = text.decode(errors="replace").encode("ascii", "replace")
        pattern_spans = [
            (kind, *match.span(0 if self._whole_matches else pattern.groups))
            for kind, pattern, min_len in self._shapes
            for match in pattern.finditer(ascii_text)
            if len(match[pattern.groups]) >= min_len
        ]
        return sorted(
            [*pattern_spans, *self._random_runs(ascii_text, pattern_spans)],
            key=lambda span: span[1],
        )

    def _random_runs(
        self, ascii_text: bytes, pattern_spans: list[tuple[str, int, int]]
    ) -> Iterator[tuple[str, int, int]]:
        covered = bytearray(len(ascii_text))
        for _, start, end in pattern_spans:
            covered[start:end] = b"\1" * (end - start)
        for rule, run in self._candidates(ascii_text):
            start, end = run.span()
            if 0 not in covered[start:end]:
                continue
            if not any(pattern.search(run[0]) for pattern in self._allowed):
                if not any(
                    entropy >= rule.min_bits
                    for entropy in window_entropies(run[0], rule.window)
                ):
                    continue
                yield rule.kind, start, end
            covered[start:end] = b"\1" * (end - start)

    def _candidates(
        self, ascii_text: bytes
    ) -> Iterator[tuple[CharacterClass, re.Match]]:
        """Yield each class's runs of at least one window. A single-pass prefilter finds the few regions to search."""
        for region in self._stretch.finditer(ascii_text.translate(self._class_marks)):
            for rule, pattern in self._classes:
                yield from (
                    (rule, run) for run in pattern.finditer(ascii_text, *region.span())
                )
