"""Field splitting for web-server access-log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters that separate fields in the loose (any-whitespace) reading of a log line.
LOOSE_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"


def positional_fields(line: Column) -> Column:
    """Fields by position: trailing spaces removed, then split at every single space.

    Two spaces in a row give an empty field, so positions are taken literally.  An empty line has one
    empty field.
    """
    return F.split(F.rtrim(line), " ", -1)


def loose_fields(line: Column) -> Column:
    """Fields as maximal runs of non-whitespace characters."""
    return F.filter(F.split(F.coalesce(line, F.lit("")), LOOSE_SEPARATORS, -1),
                    lambda piece: piece != F.lit(""))


def field(fields: Column, position: int) -> Column:
    """0-based field ``position``, NULL when the line is shorter."""
    return F.get(fields, position)
