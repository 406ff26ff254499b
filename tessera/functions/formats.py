"""Text renderings of composite keys used in exported result files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_key(item: Column, neighbor: Column) -> Column:
    """``item=(u, v)``: the key of a directed item pair."""
    return F.format_string("item=(%s, %s)", item, neighbor)


def sequence_pair_key(seq_id: Column, item: Column, neighbor: Column) -> Column:
    """``[customerId=H, item=(u, v)]``: a pair key qualified by the sequence it came from."""
    return F.format_string("[customerId=%s, item=(%s, %s)]", seq_id, item, neighbor)


def cell_key(i: Column, j: Column) -> Column:
    """``i,j``: the key of a matrix cell."""
    return F.format_string("%s,%s", i, j)


def tab_line(key: Column, value: Column) -> Column:
    """``key TAB value``, the layout of key/value text exports."""
    return F.concat_ws("\t", key, value.cast("string"))


def tuple_line(key: Column, value: Column) -> Column:
    """``(key,value)``, the layout of tuple text exports."""
    return F.format_string("(%s,%s)", key, value.cast("string"))
