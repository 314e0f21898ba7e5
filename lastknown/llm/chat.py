"""Render conversations as training texts that provably parse back into their turns. Only built-in functions run."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import IntEnum
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    element_at,
    floor,
    forall,
    get,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from lastknown.llm.frames import let

# The strings that open and close a turn of each usual role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


class EscapeLevel(IntEnum):
    """How much of a turn is written as character references such as ``&#91;``, from least to most."""

    NOTHING = 0
    CONTROL_STRINGS = 1
    RESERVED_CHARACTERS = 2


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar ``start (opening content closing)*``, in which content holds no control string.

    A role without markers of its own uses ``other``, and its name is the first line of the content.
    """

    start: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other: tuple[str, str] = ("[ROLE]", "[/ROLE]")

    def __post_init__(self) -> None:
        if any(
            longer.startswith(shorter)
            for shorter, longer in permutations(self._controls, 2)
        ):
            raise ValueError("no control string may begin with another")
        if len({opening for opening, _ in self._pairs}) < len(self._pairs):
            raise ValueError("each role needs an opening of its own")
        if not all(re.match(r"[^&#;0-9\n]", control) for control in self._controls):
            raise ValueError(
                "a control string must not be empty, or begin like a character reference or a line break"
            )

    def render_turn(self, role: Column, text: Column, escaping: EscapeLevel) -> Column:
        name = self._escaped(role, escaping)
        if escaping == EscapeLevel.RESERVED_CHARACTERS:
            name = replace(name, lit("\n"), _char_reference("\n"))
        heading = when(role.isin(*self.roles), "").otherwise(concat(name, lit("\n")))
        opening = coalesce(
            _map_lookup(role, {key: pair[0] for key, pair in self.roles.items()}),
            lit(self.other[0]),
        )
        return concat(
            opening,
            heading,
            self._escaped(text, escaping),
            _map_lookup(opening, dict(self._pairs)),
        )

    def parse(self, formatted: Column) -> Column:
        """The list of (``role``, ``text``) that a formatted text holds, or null if it breaks the grammar."""
        any_control = f"(?=[{_regex_literal(self._reserved)}])(?:{'|'.join(map(_regex_literal, self._controls))})"
        scanned = struct(
            regexp_extract_all(formatted, lit(any_control), 0).alias("controls"),
            split(formatted, any_control).alias("gaps"),
        )
        return let(
            scanned, lambda tokens: self._turns(tokens["controls"], tokens["gaps"])
        )

    def unescaped(self, content: Column) -> Column:
        for character in f"{self._reserved}\n&":
            content = replace(content, _char_reference(character), lit(character))
        return content

    def _turns(self, controls: Column, gaps: Column) -> Column:
        """Control string ``n`` lies between the gaps ``n`` and ``n + 1``. Turns open at the odd ones."""
        openings = F.filter(
            sequence(lit(0), size(controls) - 1), lambda at: at % 2 == 1
        )

        def is_sound(at: Column) -> Column:
            is_closed = _map_lookup(controls[at], dict(self._pairs)) == get(
                controls, at + 1
            )
            return is_closed & (get(gaps, at + 2) == "")

        def turn(at: Column) -> Column:
            role = _map_lookup(
                controls[at], {pair[0]: name for name, pair in self.roles.items()}
            )
            heading_and_text = split(gaps[at + 1], "\n", 2)
            text = when(role.isNull(), get(heading_and_text, 1)).otherwise(gaps[at + 1])
            role = coalesce(role, self.unescaped(heading_and_text[0]))
            return struct(role.alias("role"), self.unescaped(text).alias("text"))

        starts_well = (
            (gaps[0] == "") & (get(controls, 0) == self.start) & (get(gaps, 1) == "")
        )
        return when(starts_well & forall(openings, is_sound), transform(openings, turn))

    def _escaped(self, content: Column, escaping: EscapeLevel) -> Column:
        if escaping == EscapeLevel.CONTROL_STRINGS:
            for control in self._controls:
                content = replace(
                    content,
                    lit(control),
                    concat(_char_reference(control[0]), lit(control[1:])),
                )
        elif escaping == EscapeLevel.RESERVED_CHARACTERS:
            for character in f"&{self._reserved}":
                content = replace(content, lit(character), _char_reference(character))
        return content

    @property
    def _pairs(self) -> list[tuple[str, str]]:
        return [*self.roles.values(), self.other]

    @property
    def _controls(self) -> list[str]:
        return sorted({self.start, *chain.from_iterable(self._pairs)})

    @property
    def _reserved(self) -> str:
        """The characters that control strings begin with."""
        return "".join(sorted({control[0] for control in self._controls}))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    learnt_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``) as one training text per conversation.

    Each turn is rendered, parsed again and compared with its source, with more escaping each time, until the two are
    identical. So harmless text stays as it is, and no text can pose as a turn.

    Returns ``conv_id``, ``part``, ``formatted``, ``n_escaped`` turns, and ``loss_spans``: the (``start``, ``end``) in
    code points of each text of ``learnt_role``. Each ``turns_per_part`` turn numbers form a part, so an endless
    conversation is spread over many rows and tasks; a usual one is just part 0.

    A null role or text is empty. Turns without a number come last, in a null part. Ties go by role and text, repeated
    rows are repeated turns, and null is a ``conv_id`` like any other. Texts are never cut, and bytes that are not
    UTF-8 become U+FFFD. Other columns are ignored, and an empty table gives no rows.
    """
    role, text = col("role"), col("text")
    said = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    sources = turns.select("conv_id", "turn", *said)

    def survives(escaping: EscapeLevel) -> Column:
        rendered = concat(
            lit(template.start), template.render_turn(role, text, escaping)
        )
        return template.parse(rendered) == array(struct(role, text))

    least_escaping = coalesce(
        *(when(survives(escaping), escaping.value) for escaping in EscapeLevel),
        raise_error("a turn does not survive the template's round trip"),
    )
    parts = (
        sources.withColumns(
            {"escaping": least_escaping, "part": floor(col("turn") / turns_per_part)}
        )
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list(struct("turn", "role", "text", "escaping"))).alias(
                "turns"
            )
        )
    )

    def rendered(turn: Column) -> Column:
        return coalesce(
            *(
                when(
                    turn["escaping"] == escaping.value,
                    template.render_turn(turn["role"], turn["text"], escaping),
                )
                for escaping in EscapeLevel
            )
        )

    pieces = col("pieces")
    return parts.withColumn("pieces", transform("turns", rendered)).select(
        "conv_id",
        "part",
        concat_ws("", lit(template.start), pieces).alias("formatted"),
        size(array_remove("turns.escaping", EscapeLevel.NOTHING.value)).alias(
            "n_escaped"
        ),
        _text_spans(pieces, col("turns.role"), template, learnt_role).alias(
            "loss_spans"
        ),
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All that a model learns from a formatted text, unescaped and with nothing between the turns."""

    def under(span: Column) -> Column:
        return template.unescaped(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return concat_ws("", transform(loss_spans, under))


def _text_spans(
    pieces: Column, roles: Column, template: ChatTemplate, role: str
) -> Column:
    if role not in template.roles:
        raise ValueError(f"the template has no markers for the role {role}")
    opening, closing = template.roles[role]
    bounds = aggregate(
        pieces,
        array(lit(len(template.start))),
        lambda so_far, piece: array_append(
            so_far, element_at(so_far, -1) + length(piece)
        ),
    )

    def spans(at: Column) -> Column:
        def span(speaker: Column, n: Column) -> Column:
            start = at[n] + len(opening)
            end = at[n + 1] - len(closing)
            return when(speaker == role, struct(start.alias("start"), end.alias("end")))

        return array_compact(transform(roles, span))

    return let(bounds, spans)


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), key
    )


def _char_reference(character: str) -> Column:
    return lit(f"&#{ord(character)};")


def _regex_literal(characters: str) -> str:
    """A Java pattern for exactly these characters."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in characters)
