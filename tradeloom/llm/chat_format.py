"""Chat formatting with round-trip validation, using only native Spark expressions.

Each turn is rendered, parsed and compared with its source. On a mismatch, the check is repeated at
the next escape level. Ordinary text therefore stays verbatim, and content cannot inject or hide a
turn. The grammar is::

    conversation = turn*
    turn         = TURN_START role "\\n" content TURN_END "\\n"

Neither role nor content contains a control token. Characters are escaped as in HTML: ``&#60;``.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.conditions import any_of


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, plus ``reserved`` tokens that must not appear in content either."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        for token in self.controls:
            if len(token) < 2 or re.search(r"^\d|[&#;\n]", token):
                raise ValueError(
                    f"{token!r} could be confused with an escape or a line end"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens: the turn delimiters and the reserved tokens."""
        return (self.turn_start, self.turn_end, *self.reserved)

    def render(self, role: Column, content: Column) -> Column:
        """Render one turn from an already escaped role and content."""
        return F.concat(
            F.lit(self.turn_start), role, F.lit("\n"), content, F.lit(self.closing)
        )

    @property
    def closing(self) -> str:
        """The suffix that follows a turn's content."""
        return self.turn_end + "\n"

    def escapes(self, level: int, is_role: bool) -> dict[str, str]:
        """Return the replacements for an escape level.

        Level 0 escapes nothing, level 1 escapes strings that the grammar forbids, and level 2 also
        escapes text that looks like an escape sequence.
        """
        forbidden = [*self.controls, "\n"] if is_role else self.controls
        to_escape = [[], forbidden, ["&#", *forbidden]][level]
        return {token: _to_html_entity(token[0]) + token[1:] for token in to_escape}

    def unescape(self, escaped: Column) -> Column:
        """Restore the original text of an escaped role or content."""
        first_chars = sorted({token[0] for token in self.controls})
        return _replace_all(
            escaped, {_to_html_entity(char): char for char in [*first_chars, "\n", "&"]}
        )

    def parse(self, formatted: Column) -> Column:
        """Parse text into an array of ``role`` and ``text`` structs. Malformed turns are null."""
        start_pattern = "".join(f"\\x{{{ord(char):x}}}" for char in self.turn_start)
        segments = F.filter(
            F.split(formatted, f"(?={start_pattern})"), lambda segment: segment != ""
        )
        return F.transform(F.transform(segments, self._inside), self._turn)

    def _inside(self, segment: Column) -> Column:
        is_delimited = F.startswith(segment, F.lit(self.turn_start)) & segment.endswith(
            self.closing
        )
        body_length = F.length(segment) - len(self.turn_start) - len(self.closing)
        return F.when(
            is_delimited, F.substring(segment, len(self.turn_start) + 1, body_length)
        )

    def _turn(self, body: Column) -> Column:
        is_valid = body.contains("\n") & ~any_of(map(body.contains, self.controls))
        role = F.substring_index(body, "\n", 1)
        content = F.substr(body, F.instr(body, "\n") + 1)
        turn = F.struct(
            self.unescape(role).alias("role"), self.unescape(content).alias("text")
        )
        return F.when(is_valid, turn)


def render_escaped_turn(
    role: Column, text: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Render a turn at the lowest escape level that round-trips its role and text exactly."""
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))
    attempts = [
        template.render(
            _replace_all(role, template.escapes(level, is_role=True)),
            _replace_all(text, template.escapes(level, is_role=False)),
        )
        for level in range(3)
    ]
    verified = (
        F.when(template.parse(attempt).eqNullSafe(expected), attempt)
        for attempt in attempts
    )
    return F.coalesce(
        *verified, F.raise_error(f"A turn cannot be read back from {template}")
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = 64,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``. Each span gives the ``start``
    and ``length``, in code points, of the content of a turn whose role is in ``loss_roles``. A part
    covers ``turns_per_part`` turn numbers, so a very long conversation is split across rows and
    tasks. Concatenate its parts in order to get the full text.

    A null role or text is treated as an empty string. Turns with a null number come last, in a null
    part, and ties are broken by role and text. Duplicate rows produce duplicate turns. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces
    empty output.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    rendered = F.struct(
        "turn",
        "role",
        render_escaped_turn(F.col("role"), F.col("text"), template).alias("rendered"),
    )

    def add_span(acc: Column, turn: Column) -> Column:
        header_length = F.instr(turn.rendered, "\n")
        turn_length = F.length(turn.rendered)
        start = acc.end + header_length
        length = turn_length - header_length - len(template.closing)
        span = F.struct(start.alias("start"), length.cast("long").alias("length"))
        is_loss_role = turn.role.isin(*loss_roles)
        spans = F.when(is_loss_role, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((acc.end + turn_length).alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, length: long>>")
    initial_state = F.struct(
        F.lit(0).cast("long").alias("end"), empty_spans.alias("spans")
    )
    return (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .groupBy("conv_id", F.floor(F.col("turn") / turns_per_part).alias("part"))
        .agg(F.sort_array(F.collect_list(rendered)).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.array_join("turns.rendered", "").alias("formatted"),
            F.aggregate("turns", initial_state, add_span).spans.alias("loss_spans"),
        )
    )


def extract_loss_text(
    formatted_col: str, spans_col: str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract, unescape and concatenate the text covered by the loss spans."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.substring(formatted_col, span.start + 1, span.length)
        )

    return F.array_join(F.transform(spans_col, extract_span), "")


def _to_html_entity(char: str) -> str:
    return f"&#{ord(char)};"


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements.items(), text
    )
