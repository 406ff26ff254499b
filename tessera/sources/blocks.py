"""Text files delivered as table rows, each row a block of a file's content.

Blocks end between any two characters, also inside a line or between CR and LF.  Blocks are cut into lines
where they lie; only the pieces at block borders are brought together, so no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import parse_int64

BYTE_ORDER_MARK = "\ufeff"
# The places after LF and CR LF, and after a CR that no LF follows, which ends a line of text but not a record.
_AFTER_LF = r"(?<=\n)"
_AFTER_LONE_CR = r"(?<=\r)(?!\n)"
# A comma with an even number of quotes after it.
_FIELD_COMMA = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
_DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def file_lines(blocks: DataFrame, lone_cr: bool = True) -> DataFrame:
    """``file, line_no, offset, line`` of the files in ``block_id, file, content``.

    Lines end in LF, CR LF or, with ``lone_cr``, in CR alone.

    ``offset`` counts the UTF-8 bytes before the line.  Lines come without their ending, and the first one
    without a byte order mark.  The running sums over a file sort one short row for each of its blocks.
    """
    after_end = f"{_AFTER_LF}|{_AFTER_LONE_CR}" if lone_cr else _AFTER_LF
    line_end = r"(?:\r?\n|\r)\z" if lone_cr else r"\r?\n\z"
    filled = blocks.where("content != ''")
    in_file = Window.partitionBy("file").orderBy("block_id")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    ends = F.size(F.split("content", after_end, -1)) - 1
    borders = filled.select("file", "block_id", ends.alias("ends"), F.octet_length("content").alias("bytes"),
                            F.startswith("content", F.lit("\n")).alias("lf"), F.endswith("content", F.lit("\r")).alias("cr"))
    # An LF that follows the CR of the block before it is moved there.
    borders = borders.withColumn("gives", F.col("lf") & F.coalesce(F.lag("cr").over(in_file), F.lit(False))) \
        .withColumn("takes", F.coalesce(F.lead("gives").over(in_file), F.lit(False)))
    own_ends = F.col("ends") - F.col("gives").cast("int")
    if not lone_cr:  # the CR before a moved LF was no line end of its own
        own_ends += F.col("takes").cast("int")
    own_bytes = F.col("bytes") - F.col("gives").cast("int") + F.col("takes").cast("int")
    places = borders.select("block_id", "gives", "takes",
                            F.coalesce(F.sum(own_ends).over(earlier), F.lit(0)).alias("lines_before"),
                            F.coalesce(F.sum(own_bytes).over(earlier), F.lit(0)).alias("bytes_before"))
    whole = F.concat(F.when(F.col("gives"), F.expr("substring(content, 2)")).otherwise(F.col("content")),
                     F.when(F.col("takes"), "\n").otherwise(""))
    pieces = filled.join(places, "block_id").select(
        "file", "block_id", "lines_before", "bytes_before", F.split(whole, after_end, -1).alias("pieces")).select(
        "file", "block_id", "lines_before", "bytes_before", F.size("pieces").alias("n"),
        F.posexplode("pieces").alias("place", "piece"))
    in_block = Window.partitionBy("block_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.select(
        "file", "block_id", (F.col("lines_before") + F.col("place") + 1).cast("bigint").alias("line_no"),
        (F.col("bytes_before") + F.coalesce(F.sum(F.octet_length("piece")).over(in_block), F.lit(0)))
        .cast("bigint").alias("offset"), "piece", ((F.col("place") == 0) | (F.col("place") == F.col("n") - 1)).alias("open"))
    joined = placed.where("open").groupBy("file", "line_no").agg(
        F.min("offset").alias("offset"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block_id", "piece"))), lambda part: part["piece"]),
                     "").alias("piece"))
    lines = placed.where("not open").select("file", "line_no", "offset", "piece").unionByName(joined)
    marked = (F.col("line_no") == 1) & F.startswith("piece", F.lit(BYTE_ORDER_MARK))
    return lines.withColumn("piece", F.when(marked, F.expr("substring(piece, 2)")).otherwise(F.col("piece"))) \
        .where("piece != ''").select("file", "line_no", "offset", F.regexp_replace("piece", line_end, "").alias("line"))


def _value(field: Column) -> Column:
    """A CSV field without quotes and outer spaces; NULL when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.trim(field), r'\A"|"\z', "")), F.lit(""))


def salary_records(blocks: DataFrame) -> DataFrame:
    """The records of salary exports in CSV, header and blank lines left out: ``file, line_no, line``, the typed
    columns, and ``readable``.

    A record is readable with seven fields, an integer id, and numbers or nothing as years and salary.
    """
    lines = file_lines(blocks, lone_cr=False).where((F.col("line_no") > 1) & (F.trim("line") != ""))
    fields = lines.select("file", "line_no", "line", F.transform(F.split("line", _FIELD_COMMA, -1), _value).alias("f"))
    text = [F.get("f", F.lit(i)) for i in range(7)]
    typed = fields.select(
        "file", "line_no", "line", "f", parse_int64(text[0]).alias("faculty_id"), text[1].alias("rank"),
        text[2].alias("discipline"), parse_int64(text[3]).try_cast("int").alias("yrs_since_phd"),
        parse_int64(text[4]).try_cast("int").alias("yrs_service"), text[5].alias("sex"),
        F.when(text[6].rlike(_DECIMAL), text[6].try_cast("double")).alias("salary"))
    readable = (F.size("f") == 7) & F.col("faculty_id").isNotNull()
    for i, name in ((3, "yrs_since_phd"), (4, "yrs_service"), (6, "salary")):
        readable &= F.get("f", F.lit(i)).isNull() | F.col(name).isNotNull()
    return typed.withColumn("readable", readable).drop("f")
