"""Render conversations as training text with round-trip validation.

Each turn is rendered, parsed back and compared with its source. On a mismatch it is retried with
stronger escaping, so text that does not conflict with the template stays verbatim. Only built-in
Spark functions are used.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    greatest,
    isnotnull,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from sensorweir.llm.columns import let, text_or_empty

TURNS_PER_PART = 1024

_LABEL_SEPARATOR = ": "
_TURN_TERMINATOR = "\n"
_CUSTOM_ROLE_PREFIX = "role="


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat template with the grammar `turn := opening label ": " body closing "\n"`.

    A body cannot contain either delimiter. Delimiters are escaped with a backslash after the first
    character, as in `<\/turn>`, and text that already looks escaped gets an extra backslash. Other
    backslashes are literal. A role without a label is URL-encoded and prefixed with `role=`.
    """

    opening: str = "### "
    closing: str = "</turn>"
    labels: Mapping[str, str] = field(
        default_factory=lambda: {
            "system": "System",
            "user": "User",
            "assistant": "Assistant",
        }
    )

    def header(self, role: Column) -> Column:
        fallback_label = concat(lit(_CUSTOM_ROLE_PREFIX), url_encode(role))
        label = coalesce(_lookup_value(role, self.labels), fallback_label)
        return concat(lit(self.opening), label, lit(_LABEL_SEPARATOR))

    @property
    def footer(self) -> str:
        return self.closing + _TURN_TERMINATOR

    def escapings(self, text: Column) -> list[Column]:
        """Return `text` verbatim, with delimiters escaped, and with existing escapes escaped too."""
        patterns = [self._escape_sites(""), self._escape_sites(r"\\*+")]
        return [text, *[regexp_replace(text, pattern, r"\\") for pattern in patterns]]

    def unescaped(self, body: Column) -> Column:
        return regexp_replace(body, self._escape_sites(r"\\++") + r"\\", "")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs.

        Malformed turns become null elements. Returns null if the text is truncated.
        """
        raw_turns = split(formatted, re.escape(self.footer))
        return let(
            raw_turns,
            lambda segments: when(
                element_at(segments, -1) == "",
                transform(F.slice(segments, 1, size(segments) - 1), self._parse_turn),
            ),
        )

    def _parse_turn(self, raw_turn: Column) -> Column:
        roles_by_label = {label: role for role, label in self.labels.items()}

        def build_turn(label: Column, body: Column) -> Column:
            custom_role = try_url_decode(
                substr(label, lit(len(_CUSTOM_ROLE_PREFIX) + 1))
            )
            role = when(label.startswith(_CUSTOM_ROLE_PREFIX), custom_role).otherwise(
                _lookup_value(label, roles_by_label)
            )
            is_valid = (
                role.isNotNull()
                & ~body.contains(self.opening)
                & ~body.contains(self.closing)
            )
            text = when(body.contains("\\"), self.unescaped(body)).otherwise(body)
            return when(is_valid, struct(role.alias("role"), text.alias("text")))

        def parse_with_label(label: Column) -> Column:
            body_start = length(label) + len(self.opening) + len(_LABEL_SEPARATOR) + 1
            return let(
                substr(raw_turn, body_start), lambda body: build_turn(label, body)
            )

        header_pattern = (
            rf"\A{re.escape(self.opening)}([^:]*+){re.escape(_LABEL_SEPARATOR)}"
        )
        return let(regexp_extract(raw_turn, header_pattern, 1), parse_with_label)

    def _escape_sites(self, escape_pattern: str) -> str:
        """Build a zero-width regex that matches after the first character of each delimiter."""
        patterns = [
            f"(?<={re.escape(delimiter[0])})(?={escape_pattern}{re.escape(delimiter[1:])})"
            for delimiter in (self.opening, self.closing)
        ]
        return f"(?:{'|'.join(patterns)})"


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the template to (`conv_id`, `turn`, `role`, `text`) rows, ignoring other columns.

    Returns `conv_id`, `part`, `formatted`, and `loss_mask`: the `start` and `length` in UTF-8 bytes
    of each body whose role is in `trained_roles`. Long conversations are split into parts every
    `turns_per_part` turn numbers, so they do not have to fit in one task.

    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation.
    Null turn numbers sort first, and ties are broken by rendered text. Duplicate rows are kept, and
    text is never truncated. Empty input returns no rows. The job fails if the template cannot
    represent some text.
    """
    role = text_or_empty("role")
    rendered_df = turns_df.select(
        "conv_id",
        greatest(call_function("div", "turn", lit(turns_per_part)), lit(0)).alias(
            "part"
        ),
        "turn",
        when(role.isin(*trained_roles), octet_length(template.header(role))).alias(
            "header"
        ),
        _render_round_trip_safe(role, text_or_empty("text"), template).alias(
            "rendered"
        ),
    )

    turn_size = octet_length("rendered")
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "rendered")
    start_offset = (
        F.sum(turn_size).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_size
    )
    body_span = struct(
        (col("start") + col("header")).cast("int").alias("start"),
        (turn_size - col("header") - len(template.footer.encode())).alias("length"),
    )
    sorted_turns = sort_array(collect_list(struct("start", "rendered")))
    return (
        rendered_df.withColumn("start", start_offset)
        .groupBy("conv_id", "part")
        .agg(
            array_join(sorted_turns["rendered"], "").alias("formatted"),
            sort_array(collect_list(when(isnotnull("header"), body_span))).alias(
                "loss_mask"
            ),
        )
    )


def extract_loss_mask_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Extract and unescape the text of each loss mask span."""

    def extract_bodies(data: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: template.unescaped(
                substring(data, span["start"] + 1, span["length"]).cast("string")
            ),
        )

    return let(formatted.cast("binary"), extract_bodies)


def _render_round_trip_safe(
    role: Column, text: Column, template: ChatTemplate
) -> Column:
    def render_first_valid(turn: Column) -> Column:
        candidates = [
            let(
                concat(template.header(turn["role"]), body, lit(template.footer)),
                lambda rendered: when(
                    template.parse(rendered) == array(turn), rendered
                ),
            )
            for body in template.escapings(turn["text"])
        ]
        return coalesce(
            *candidates, raise_error("a turn does not survive this chat template")
        )

    return let(struct(role.alias("role"), text.alias("text")), render_first_valid)


def _lookup_value(key: Column, mapping: Mapping[str, str]) -> Column:
    return coalesce(
        *[when(key == name, value) for name, value in mapping.items()], lit(None)
    )
