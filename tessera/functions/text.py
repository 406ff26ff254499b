"""Tokenisers and case folding as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of case-sensitive word tokens: space, tab, LF, CR and form feed.
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]+"
# Whitespace runs that split words before case folding: space, tab, LF, vertical tab, form feed, CR.
FOLD_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"


def split_nonempty(text: Column, separators: str) -> Column:
    """Split ``text`` on a separator pattern and drop the empty pieces; NULL text gives an empty array."""
    parts = F.split(F.coalesce(text, F.lit("")), separators, -1)
    return F.filter(parts, lambda piece: piece != F.lit(""))


def word_tokens(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return split_nonempty(text, TOKEN_SEPARATORS)


def fold_pieces(text: Column) -> Column:
    """Whitespace-separated pieces used by the case-folded word count."""
    return split_nonempty(text, FOLD_SEPARATORS)
