"""Personal data: fixed formats, and identifiers that stand where personal data usually stands.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their format and serve as seeds.
The two words before a seed form a pattern.  Every number is a possible instance, with all its groups when it is
written in groups, and the patterns and instances that occur together form a graph.  Scores are passed over it a
few times: a pattern is as good as the share of its instances that are good, and an instance is as good as its
patterns are on average, so that a common number is not made good by the many words it follows.
Where patterns with high confidence and several different seeds precede a number of no known format, it is
reported as ``identifier``.

All steps are DataFrame expressions.  Texts are read once; the graph holds only numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import work_folder, written

KINDS = ("email", "ip", "card", "phone", "identifier")
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.6
ROUNDS = 3
# A number with fewer digits is also a word of the pattern after it, as in "line 2 phone".
WORD_DIGITS = 5

# Possessive quantifiers give the same matches as plain ones here, without trying shorter runs.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_GROUP = r"(?=[^\s0-9]*+[0-9])\S++"
# Groups with digits, joined by single spaces or by a dash or slash between spaces.
NUMBER = rf"(?<!\S){_GROUP}(?:\x20(?:[/-]\x20)?{_GROUP})*+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

_SPAN = "array<struct<start:int,stop:int,value:string,pattern:string>>"


def _pattern(before: Column) -> Column:
    """The last two words of the text before a match, without case and punctuation."""
    words = F.filter(F.split(F.lower(F.regexp_replace(F.right(before, F.lit(80)), r"[\p{Punct}]+", "")), r"\s+"),
                     lambda word: word != "")
    return F.array_join(F.slice(words, F.greatest(F.lit(1), F.size(words) - 1), F.lit(2)), " ")


def _spans(text: Column, expression: str, possible: Column, word_digits: int = 0) -> Column:
    """All matches with their places in code points.  ``possible`` is a cheap test that must hold for any.

    A pattern does not reach back beyond the match before it, unless that one has under ``word_digits`` digits.
    """
    found = F.regexp_extract_all(text, F.lit(expression), F.lit(0))
    # Splitting at the same expression gives the text between the matches, and so their places.
    gaps = F.slice(F.split(text, expression, -1), F.lit(1), F.size(found))
    sizes = F.zip_with(gaps, found, lambda gap, hit: F.char_length(gap) + F.char_length(hit))
    stops = F.slice(F.aggregate(sizes, F.array(F.lit(0)), lambda sofar, size: F.concat(
        sofar, F.array(F.element_at(sofar, -1) + size))), F.lit(2), F.size(found))
    parts = [gaps.alias("gap"), found.alias("hit"), stops.alias("stop")]
    if word_digits:
        parts.append(F.slice(F.concat(F.array(F.lit("")), found), F.lit(1), F.size(found)).alias("previous"))

    def before(part: Column) -> Column:
        if not word_digits:
            return part["gap"]
        return F.when(F.char_length(_digits(part["previous"])) < word_digits, F.concat(part["previous"], part["gap"])
                      ).otherwise(part["gap"])

    spans = F.transform(F.arrays_zip(*parts), lambda part: F.struct(
        (part["stop"] - F.char_length(part["hit"])).alias("start"), part["stop"].alias("stop"),
        part["hit"].alias("value"), _pattern(before(part)).alias("pattern")))
    return F.when(possible & F.regexp_like(text, F.lit(expression)), spans).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _unknown_part(number: Column, known: Column) -> Column:
    """``number`` up to the first group that a span of ``known`` touches; what follows that has no pattern."""
    starts = F.transform(F.filter(known, lambda span: (span["start"] < number["stop"]) & (
        number["start"] < span["stop"])), lambda span: span["start"])
    # The group that is touched goes, with the space and separator before it.
    head = F.regexp_replace(F.left(number["value"], F.array_min(starts) - number["start"]),
                            r"(?:\x20[/-])?(?:\A|\x20)\S*+\z", "")
    value = F.when(F.size(starts) == 0, number["value"]).otherwise(head)
    return F.struct(number["start"].alias("start"), (number["start"] + F.char_length(value)).alias("stop"),
                    value.alias("value"), number["pattern"].alias("pattern"))


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends with its Luhn check digit."""
    def weighed(place: Column) -> Column:
        digit = F.substring(digits, F.char_length(digits) - place, F.lit(1)).cast("int")
        return F.when(place % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), lambda sum_, i: sum_ + weighed(i))
    return total % 10 == 0


def formatted_entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, the valid spans of each format, and ``numbers``: all numbers with their groups."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    some_digit = F.regexp_like("text", F.lit("[0-9]"))
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text")).select(
        "doc_id",
        _spans(F.col("text"), EMAIL, F.contains("text", F.lit("@"))).alias("email"),
        F.filter(_spans(F.col("text"), IP, some_digit), lambda span: F.regexp_like(
            span["value"], F.lit(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"))).alias("ip"),
        F.filter(_spans(F.col("text"), CARD, some_digit & F.regexp_like("text", F.lit("[0-9](?:[ -]?[0-9]){12}"))),
                 lambda span: F.char_length(_digits(span["value"])).between(13, 19) & luhn(_digits(span["value"]))
                 ).alias("card"),
        F.filter(_spans(F.col("text"), PHONE, F.contains("text", F.lit("+"))),
                 lambda span: F.char_length(_digits(span["value"])).between(9, 15)).alias("phone"),
        _spans(F.col("text"), NUMBER, some_digit, WORD_DIGITS).alias("numbers"))


def confident_patterns(edges: DataFrame, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Patterns that announce personal data, from edges ``pattern, instance, seed`` (boolean).

    Returns ``pattern, confidence, seeds``.  The number of edges does not change from round to round.
    """
    edges = written(edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), f"{folder}/edges")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for turn in range(rounds):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count("score") + 1)).alias("confidence"), F.count_if("seed").alias("seeds"))
        if turn == rounds - 1:
            break
        instances = edges.join(patterns, "pattern").groupBy("instance").agg(
            (0.9 * F.avg("confidence")).alias("belief"))
        scored = written(edges.join(instances, "instance").select(
            "pattern", "instance", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("belief")).alias("score")),
            f"{folder}/scores-{turn}")
    return patterns.where((F.col("seeds") >= MIN_SEEDS) & (F.col("confidence") >= MIN_CONFIDENCE))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, email, ip, card, phone, identifier`` for each row of ``docs``: arrays of spans with ``start``,
    ``stop`` (code points), ``value`` and the ``pattern`` before them.

    Null and empty texts have no spans.  Repeated rows are searched one by one, and their instances count once.
    """
    folder = work_folder(docs.sparkSession, "personal-data")
    rows = written(formatted_entities(docs).withColumn("row", F.monotonically_increasing_id()), f"{folder}/formatted")
    known = F.concat("email", "ip", "card", "phone")
    seeds = rows.where(F.size(known) > 0).select(F.explode(known).alias("span")).select(
        "span.pattern", F.lower("span.value").alias("instance"), F.lit(True).alias("seed"))
    unknown = rows.where(F.size("numbers") > 0).withColumn("known", known).select("row", F.explode(F.transform(
        "numbers", lambda number: _unknown_part(number, F.col("known")))).alias("span")).where("span.value != ''")
    unknown = written(unknown, f"{folder}/unknown")
    edges = seeds.unionByName(unknown.select("span.pattern", F.lower("span.value").alias("instance"),
                                             F.lit(False).alias("seed"))).where("pattern != ''")
    trusted = confident_patterns(edges, folder).select("pattern")
    found = unknown.select("row", "span", "span.pattern").join(trusted, "pattern", "left_semi").groupBy("row").agg(
        F.array_sort(F.collect_list("span")).alias("identifier"))
    return rows.join(found, "row", "left").select(
        "doc_id", *KINDS[:4], F.coalesce("identifier", F.array().cast(_SPAN)).alias("identifier"))
