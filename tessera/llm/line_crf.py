"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's score comes from its own features and those of the lines before and after
it, and neighbouring lines influence each other through the transition scores.  Forward-backward sums give
each line's probability of being good, and a document's quality is their mean weighted by line length.

Training lines carry the label of their document.  The field is fitted with numpy on a bounded sample of
labelled documents; scoring runs over all whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import bounded_slices
from tessera.llm.labelled_sample import per_class_sample

DOCS_PER_CLASS = 2000
MAX_TRAINING_LINES = 200
STEPS = 300
TEXTS_AT_ONCE = 100

_BLANK, _UPPER, _LOWER, _DIGIT, _SYMBOL, _MARK, _OTHER = range(1, 8)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[[32, *range(9, 14)]] = _BLANK
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58] = _UPPER, _LOWER, _DIGIT
_CLASS[[ord(c) for c in "#*$%&|<>@^~_=+{}[]\\/"]] = _SYMBOL
_CLASS[[ord(c) for c in ".,;:!?\"'()-"]] = _MARK
_CLASS[128:192] = 0
_RANDOM = np.random.default_rng(3).integers(1, 1 << 62, 256, dtype=np.uint64) | np.uint64(1)
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
N_FEATURES = 10


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all lines of some texts: features (lines, N_FEATURES), lengths in bytes, and each text's first line."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kinds = _CLASS[joined]
    ends = np.flatnonzero(joined == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = ends - starts

    def per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts, dtype=np.int64)

    chars = per_line((kinds != _BLANK) & (kinds != 0)).astype(np.float64)
    counts = {kind: per_line(kinds == kind) for kind in (_UPPER, _DIGIT, _SYMBOL, _MARK)}
    solid = kinds != _BLANK
    first = np.flatnonzero(solid & np.concatenate(([True], ~solid[:-1])))
    line_of = np.searchsorted(ends, first)
    words = np.bincount(line_of, minlength=len(ends)).astype(np.float64)
    again, twice = np.zeros(len(ends)), np.zeros(len(ends))
    if len(first):
        place = np.flatnonzero(solid)
        number = np.cumsum(np.concatenate(([False], np.diff(place) > 1)))
        codes = _RANDOM[joined[place]] * _POWERS[(place - first[number]) % 64]
        word = np.add.reduceat(codes, np.searchsorted(place, first))
        word = word ^ (word >> np.uint64(31))
        same = (word[1:] == word[:-1]) & (line_of[1:] == line_of[:-1])
        again = np.bincount(line_of[1:][same], minlength=len(ends)).astype(np.float64)
        own = np.sort((word & np.uint64(0xFFFFFFFF)) | (line_of.astype(np.uint64) << np.uint64(32)))
        copies = own[1:][own[1:] == own[:-1]] >> np.uint64(32)
        twice = np.bincount(copies.astype(np.int64), minlength=len(ends)).astype(np.float64)
    per_char, per_word = chars + 5, words + 2
    features = np.stack([
        np.log1p(chars) / 5, np.minimum(chars / per_word, 20) / 5, counts[_UPPER] / per_char,
        np.sqrt(counts[_SYMBOL] / per_char), counts[_MARK] / per_char * 5, np.sqrt(counts[_DIGIT] / per_char),
        again / per_word, twice / (per_word + 20) * 2, (words == 0).astype(np.float64),
        counts[_UPPER] / per_word], axis=1)
    breaks = np.array([text.count(b"\n") + 1 for text in texts])
    return features, size, np.cumsum(breaks) - breaks


def with_neighbours(features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in the same text, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[firsts] = 0
    after[firsts[1:] - 1] = 0
    after[-1] = 0
    return np.concatenate((features, before, after, np.ones((len(features), 1))), axis=1)


@dataclass
class LineField:
    """``weights`` score a line as good against bad; ``steps[i, j]`` scores state j after state i (1: good)."""
    weights: np.ndarray
    steps: np.ndarray


def marginals(scores: np.ndarray, steps: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of state 1 for each line, and the expected number of each transition over all texts.

    All texts advance together, one line at a time; those that have ended drop out.
    """
    lengths = np.diff(np.append(firsts, len(scores)))
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    local = np.exp(np.stack((-scores / 2, scores / 2), axis=1).clip(-30, 30))
    move = np.exp(steps)
    forward, backward = np.empty_like(local), np.ones_like(local)
    for t in range(lengths[0]):
        at = firsts[:active[t]] + t
        value = local[at] if t == 0 else local[at] * (forward[at - 1] @ move)
        forward[at] = value / value.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(lengths[0] - 1, 0, -1):
        at = firsts[:active[t]] + t
        onward = local[at] * backward[at]
        value = onward @ move.T
        pair = forward[at - 1][:, :, None] * move[None] * onward[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


def train(texts: list[bytes], labels: np.ndarray, steps: int = STEPS) -> LineField:
    """Maximise the likelihood of the line labels by Adam; each document weighs the same."""
    # A few texts at a time: the features of a line are small beside the tables they are counted in.
    parts = [line_features(texts[start:start + TEXTS_AT_ONCE]) for start in range(0, len(texts), TEXTS_AT_ONCE)]
    lengths = np.concatenate([np.diff(np.append(firsts, len(features))) for features, _, firsts in parts])
    firsts = np.cumsum(lengths) - lengths
    x = with_neighbours(np.concatenate([features for features, _, _ in parts]), firsts)
    states = np.repeat(labels, lengths)
    field = LineField(np.zeros(x.shape[1]), np.zeros((2, 2)))
    kept = np.array([[np.sum((lengths - 1) * (labels == 0)), 0], [0, np.sum((lengths - 1) * (labels == 1))]])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (field.weights, field.steps)]
    for step in range(1, steps + 1):
        good, expected = marginals(x @ field.weights, field.steps, firsts)
        slopes = ((good - states) @ x / len(x) + 1e-4 * field.weights,
                  (expected - kept) / len(x) + 0.02 * field.steps)
        for parameter, slope, (mean, square) in zip((field.weights, field.steps), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            parameter -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return field


def fit_quality(docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS) -> LineField | None:
    """Train on the texts of ``docs`` that ``labels`` (``doc_id, quality``: 0 or 1) marks.

    The labels are sampled first, about ``docs_per_class`` of each, so that few rows are sent to the tasks that
    read the texts and no text is shuffled.  Of a very long text the first ``MAX_TRAINING_LINES`` lines are
    learned.  None when no text is labelled.
    """
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    sample = per_class_sample(usable.distinct(), "quality", docs_per_class)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "quality", F.substring_index(text, "\n", MAX_TRAINING_LINES).alias("text")).collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (row["doc_id"] is None, row["doc_id"], row["text"]))
    return train([row["text"].encode() for row in rows], np.array([row["quality"] for row in rows]))


def _score(field: LineField | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, max_bytes=1 << 20):
            scores = np.full(batch.num_rows, 0.5)
            if field:
                features, size, firsts = line_features([(text or "").encode() for text in batch.column("text").to_pylist()])
                good, _ = marginals(with_neighbours(features, firsts) @ field.weights, field.steps, firsts)
                weight = size + 1.0
                scores = np.add.reduceat(good * weight, firsts) / np.add.reduceat(weight, firsts)
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, field: LineField | None) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``: 1 for a good text, 0 for a bad one.

    Null and empty texts are scored as one empty line.  Without a trained field every score is 0.5.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _score(field), "doc_id bigint, score double")
