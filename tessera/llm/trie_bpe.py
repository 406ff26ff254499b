"""BPE encoding of whole corpora, sharing the work of common word beginnings.

The tokens of a word's BPE encoding are fixed by one state for each of its prefixes: the last token of that
prefix's own encoding.  Reading the states backwards from the end of the word gives its tokens.  A token can
follow another one if the two, written together, are encoded as just these two; of all tokens that end at a
place exactly one fits the state before it.

The distinct new words of a batch form a trie, which is walked depth first.  A node's state is found once and
used by all words below it.  Finished words are kept in a bounded table for later batches.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tessera.llm.batches import bounded_slices, returning_memory

SLICE_BYTES = 1 << 20  # the words of a slice take some fifteen times its size
WORDS_KEPT = 250_000
PAIRS_KEPT = 250_000
WORD_END = "</w>"
_NEVER = 1 << 60

# Texts of ASCII and Latin letters are split here; for all others the tokenizer file's own rules are used.
_OTHER_SCRIPT = re.compile("[\u0180-\U0010ffff]")
_LETTERS, _DIGITS, _SPACES = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
# Runs of letters, English clitics, single digits, runs of other characters.
_SPLIT = re.compile(rf"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{_DIGITS}]|[^{_SPACES}{_LETTERS}{_DIGITS}]+")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: its own where Latin-1 prints it, else the next free
    one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class TrieEncoder:
    """Encoder for a vocabulary file with word ends and byte letters (JSON with ``vocab`` and ``merges``)."""

    def __init__(self, spec: bytes):
        data = json.loads(spec)
        model = data["model"]
        self.vocab: dict[str, int] = model["vocab"]
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.normalizer = Tokenizer.from_str(spec.decode()).normalizer
        split = data["pre_tokenizer"]["pretokenizers"][0]
        self.splitter = Split(Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"])
        self.beginnings = {token[:n] for token in self.vocab for n in range(1, len(token.removesuffix(WORD_END)) + 1)}
        self.letters = {b: letter for b, letter in enumerate(_byte_letters())}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.endings: dict[str, tuple[str, list[tuple[str, int]]]] = {}
        self.known: dict[str, bytes] = {}

    def _merged(self, symbols: list[str]) -> list[str]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        rank = self.ranks.get
        order = [rank(pair, _NEVER) for pair in zip(symbols, symbols[1:])]
        while order and (least := min(order)) < _NEVER:
            i = order.index(least)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del order[i]
            if i:
                order[i - 1] = rank((symbols[i - 1], symbols[i]), _NEVER)
            if i < len(order):
                order[i] = rank((symbols[i], symbols[i + 1]), _NEVER)
        return symbols

    def _fits(self, before: str, token: str) -> bool:
        """Whether ``before`` and ``token`` stay as they are when written together (``before`` may be empty)."""
        bare = token.removesuffix(WORD_END)
        symbols = [*before, *bare]
        if bare != token:
            symbols[-1] += WORD_END
        return self._merged(symbols) == ([before, token] if before else [token])

    def _endings(self, suffix: str) -> tuple[str, list[tuple[str, int]]]:
        """For a word that ends in ``suffix``: the longest end that can grow into a token, and all tokens that
        the word ends in with their lengths in letters, longest first."""
        letters = len(suffix.removesuffix(WORD_END))
        ends = [suffix[start:] for start in range(letters)]
        return (next((end for end in ends if end in self.beginnings), ""),
                [(end, letters - start) for start, end in enumerate(ends) if end in self.vocab])

    def _next_state(self, states: list[str], suffix: str, letter: str) -> tuple[str, str]:
        """The last token of a prefix and its longest end that can grow into a token, from the last tokens of all
        shorter prefixes, the same end of the prefix before, and the new letter."""
        suffix += letter
        known = self.endings.get(suffix)
        if known is None:
            known = self.endings[suffix] = self._endings(suffix)
        fitting = self.fitting
        for token, size in known[1]:
            pair = (states[-size], token)
            fits = fitting.get(pair)
            if fits is None:
                fits = fitting[pair] = self._fits(*pair)
            if fits:
                return token, known[0]
        raise ValueError(f"the vocabulary cannot spell a word with {suffix!r}")

    def learn(self, words: set[str]) -> None:
        """Encode ``words`` and keep their ids.

        In sorted order the words are the trie, depth first: each one leaves the path of the word before it
        at the node where they part, and only the nodes from there on are new.  ``states[i]`` is the last
        token of the first i letters on the path, and ``suffixes[i]`` their longest end that can grow into one.
        """
        letters, next_state = self.letters, self._next_state
        path, states, suffixes = "", [""], [""]
        for spelled, word in sorted((word.encode().decode("latin-1").translate(letters), word) for word in words):
            shared, most = 0, min(len(path), len(spelled) - 1)
            while shared < most and path[shared] == spelled[shared]:
                shared += 1
            del states[shared + 1:], suffixes[shared + 1:]
            path = spelled[:-1]
            for letter in path[shared:]:
                token, suffix = next_state(states, suffixes[-1], letter)
                states.append(token)
                suffixes.append(suffix)
            token, _ = next_state(states, suffixes[-1], spelled[-1] + WORD_END)
            ids, rest = [self.vocab[token]], len(spelled) - len(token) + len(WORD_END)
            while rest:
                token = states[rest]
                ids.append(self.vocab[token])
                rest -= len(token)
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids[::-1])

    def _words(self, text: str) -> list[str]:
        if _OTHER_SCRIPT.search(text):
            return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]
        return _SPLIT.findall(text.lower())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            parts = self.special_split.split(text) if text and self.special_split else [text or ""]
            words = self._words(parts[0])
            for mark, part in zip(parts[1::2], parts[2::2]):
                words += [mark, *self._words(part)]
            split.append(words)
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        if not self.known:
            self.known = {mark: struct.pack("<I", number) for mark, number in self.special.items()}
        for kept in (self.fitting, self.endings):
            if len(kept) > PAIRS_KEPT:
                kept.clear()
        self.learn(set().union(*split) - self.known.keys())
        known = self.known
        return [b"".join([known[word] for word in words]) for words in split]


class Decoder:
    """Turns packed ids of a vocabulary file back into text."""

    def __init__(self, spec: bytes):
        data = json.loads(spec)
        numbers = data["model"]["vocab"] | {token["content"]: token["id"] for token in data["added_tokens"]}
        self.names = np.empty(1 + max(numbers.values()), dtype=object)
        for token, number in numbers.items():
            self.names[number] = token

    def decode(self, rows: list[bytes]) -> list[str]:
        """The tokens of each row, joined by spaces."""
        return [" ".join(self.names[np.frombuffer(ids, "<u4")].tolist()) for ids in rows]


def _map(spec, carried: list[str], source: str, target: str, kind: pa.DataType, prepare):
    """Add ``target``, made from ``source``, to the ``carried`` columns.

    ``prepare(vocabulary file)`` gives the function that changes a list of values; it and its tables go with
    the task, so idle workers hold no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = prepare(spec.value)
        for batch in bounded_slices(batches, source, SLICE_BYTES):
            values = change(batch.column(source).to_pylist())
            yield pa.record_batch([*map(batch.column, carried), pa.array(values, kind)], [*carried, target])
    return returning_memory(run)


def _vocabulary(docs: DataFrame, vocab_file: str):
    """The vocabulary file's content for all tasks; these files have a few MB."""
    with open(vocab_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocab_file: str) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs``: the BPE ids of the whole text, packed as little-endian
    unsigned 32-bit integers.  Null and empty texts have no ids."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _map(_vocabulary(docs, vocab_file), ["doc_id"], "text", "ids", pa.binary(),
             lambda spec: TrieEncoder(spec).encode),
        "doc_id bigint, ids binary")


def decode(encoded: DataFrame, vocab_file: str) -> DataFrame:
    """``doc_id, ids, text`` for each row of ``doc_id, ids``."""
    return encoded.select("doc_id", "ids").mapInArrow(
        _map(_vocabulary(encoded, vocab_file), ["doc_id", "ids"], "ids", "text", pa.string(),
             lambda spec: Decoder(spec).decode),
        "doc_id bigint, ids binary, text string")
