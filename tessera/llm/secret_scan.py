"""Secrets in source code and text: fixed formats, and strings that zstandard cannot explain.

Passwords in assignments, access key ids and long hexadecimal strings are found by their format.  Beyond them,
every string of 16 letters, digits or signs of Base64 that stands near a word such as ``auth`` or ``private``
is a candidate.  A candidate is compressed on its own with a dictionary made of common identifiers and the text
around it, and so are the parts that continue it, such as the further lines of a key.  Common names and repeated values cost few bytes then; what still takes almost a byte for each
character is new information, and is reported as ``novel``.  A rare name that occurs nowhere else in the text
around it is new information too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import bounded_slices

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A whole run of hexadecimal digits, 24 at least.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

CONTEXT = re.compile(r"auth|bearer|credential|private|passw|pwd|secret|signature|token|api.?key|access.?key", re.I | re.A)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# What stands between the words "private" and the first line of a key block.
KEY_HEADER = re.compile(r" KEY(?: BLOCK)?-----(?:\s+[A-Za-z-]+:[^\n]*)*")
# The next part of a token with dots; a short part may stand between two long ones.
DOTTED = re.compile(r"\.{1,2}(?:[A-Za-z0-9+/_=-]{1,15}\.{1,2})?([A-Za-z0-9+/_=-]{16,})")
# The next line of wrapped Base64, also in quotes, comments or with escaped line breaks.
WRAPPED = re.compile(r"""(?:(?:\\[rn])*["']?[ \t]*[+.,\\]?[ \t]*\r?\n[ \t]*(?:[#>*|]+|//)?[ \t]*["']?|(?:\\r)?\\n)"""
                     r"""([A-Za-z0-9+/_-]++={0,2})(?=["'+.,;\\ \t]*(?:[rn]*\\?["']|\r?\n|\Z)|\\[rn])""")
KEY_END = re.compile(r"""(?:\\[rn]|["'+\s])*-----END""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+|-+|_+")
NEARBY = 48
PIECE = 256
SURROUNDINGS = 2048
MIN_NOVELTY = 0.8

# Names that are common in source code, configuration files and URLs.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 access_token authorization bearer "
    "client_id client_secret config connection credentials database default encryption environment example "
    "function httpclient identifier implementation initialize localhost management manager parameter password "
    "placeholder private_key production properties public_key repository request response return service "
    "session signature string template timestamp undefined username validate version changeme your_api_key_here "
    "00000000000000000000 xxxxxxxxxxxxxxxxxxxx")


def novelty(candidate: str, surroundings: str, identifiers: str = IDENTIFIERS) -> float:
    """Marginal compressed bytes of ``candidate`` for each of its characters, given the text around it.

    Long candidates are compressed in pieces: over many characters even random letters and digits take only the
    three quarters of a byte that each of them is worth.
    """
    known = zstandard.ZstdCompressionDict((identifiers + " " + surroundings).encode(), zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False)
    count = -(-len(candidate) // PIECE)
    edges = [len(candidate) * i // count for i in range(count + 1)]
    sizes = [len(press.compress(candidate[a:b].encode())) for a, b in zip(edges, edges[1:])]
    return (sum(sizes) - count * len(press.compress(b""))) / len(candidate)


def adjoining_parts(text: str, start: int) -> Iterator[tuple[int, int]]:
    """The candidate at ``start`` and those that continue it: parts after a dot, and further lines of a block.

    A line of under 16 characters ends a block.  It belongs to it when the end mark of a key follows, or when it is
    padded to a multiple of four as Base64 is and is not written like a word.
    """
    end = CANDIDATE.match(text, start).end()
    yield start, end
    while following := DOTTED.match(text, end) or WRAPPED.match(text, end):
        start, end = following.span(1)
        if end - start < 16:
            if KEY_END.match(text, end) or (end - start) % 4 == 0 and not WORD.fullmatch(text, start, end):
                yield start, end
            return
        yield start, end


def find_secrets(text: str | None, identifiers: str = IDENTIFIERS) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret in code points, by start and then kind."""
    text = text or ""
    spans = []
    folded = text.encode().lower()
    if any(word in folded for word in (b"passw", b"secret", b"token", b"api")):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    taken, reach = [(a, b) for _, a, b in spans], -1
    for context in CONTEXT.finditer(text):
        header = KEY_HEADER.match(text, context.end())
        near = header.end() if header else context.end()
        while first := CANDIDATE.search(text, max(near, reach), near + NEARBY + 16):
            last = None
            for start, end in adjoining_parts(text, first.start()):
                reach = end
                if end - start >= 16:
                    around = text[max(0, start - SURROUNDINGS):start] + text[end:end + SURROUNDINGS]
                    novel = not any(a < end and start < b for a, b in taken) and (
                        novelty(text[start:end], around, identifiers) >= MIN_NOVELTY)
                    if novel and last is None:
                        spans.append(("novel", start, end))
                    elif novel:
                        spans[-1] = ("novel", spans[-1][1], end)
                    last = end if novel else None
                elif last is not None:
                    # The short last line of a block.
                    spans[-1] = ("novel", spans[-1][1], end)
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _scan(identifiers: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
        for batch in bounded_slices(batches):
            found = [[dict(zip(("kind", "start", "stop"), span)) for span in find_secrets(text, identifiers)]
                     for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])
    return run


def scan_secrets(docs: DataFrame, identifiers: str = IDENTIFIERS) -> DataFrame:
    """``doc_id, secrets`` for each row of ``docs``: an array of ``(kind, start, stop)`` in code points.

    Null and empty texts have none.  ``identifiers`` is text with the names that candidates are primed with.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _scan(identifiers), "doc_id bigint, secrets array<struct<kind:string,start:bigint,stop:bigint>>")
