r"""Column expressions that format and parse conversations using the chat template.

A turn is ``<|turn|>role<|text|>text<|end|>`` followed by a newline. Every marker starts with
``<|``, which never appears in an escaped role or text: escaping inserts a backslash wherever ``<``
is followed by zero or more backslashes and ``|``. All other text is unchanged, and removing one
backslash restores the original.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
)

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>\n"


def escape(text: Column | str) -> Column:
    """Escape ``text`` so that none of it can be parsed as a marker. Null becomes empty."""
    return regexp_replace(coalesce(text, lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column | str) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def turn_header(role: Column | str) -> Column:
    """Build the header that precedes a turn's text."""
    return concat(lit(TURN), escape(role), lit(TEXT))


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(turn, "|".join(map(re.escape, (TEXT, END))))
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    turns = F.filter(split(formatted, re.escape(TURN)), lambda _, index: index > 0)
    return transform(turns, parse_turn)


def extract_spans(formatted: Column | str, spans: Column | str) -> Column:
    """Extract and unescape the text at each byte span of a formatted conversation."""

    def slice_spans(content: Column) -> Column:
        slices = transform(
            spans, lambda span: substring(content, span.start + 1, span["length"])
        )
        return transform(slices.cast("array<string>"), unescape)

    # Bind the bytes to a lambda argument so they are evaluated once rather than once per span.
    return transform(array(formatted).cast("array<binary>"), slice_spans)[0]
