"""Language identification with a small convolutional network over bytes.

Windows of ``WINDOW`` bytes are embedded, passed through filters of several widths, reduced to the largest
response of each filter, and classified by a softmax layer.  The network is trained with numpy on windows of a
bounded sample of labelled documents.  To classify a document, windows cover its whole text, and the
probabilities of all windows are averaged.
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

WINDOW = 256
WIDTHS = (2, 3, 4)
SPAN = WINDOW - max(WIDTHS) + 1
FILTERS = 8
EMBEDDING = 8
DOCS_PER_LANGUAGE = 1000
EPOCHS = 15
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``embedding`` (256, e); for each width ``filters`` (width, e, f) and ``shifts`` (f); the softmax layer."""
    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    shifts: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.shifts, self.weights, self.bias]


def windows_of(data: bytes) -> np.ndarray:
    """Windows that cover all of ``data``; the last one ends with it, a short text is padded with zeros."""
    codes = np.frombuffer(data, np.uint8)
    if len(codes) <= WINDOW:
        return np.pad(codes, (0, WINDOW - len(codes)))[None]
    whole = codes[:len(codes) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return whole if len(codes) % WINDOW == 0 else np.concatenate((whole, codes[None, -WINDOW:]))


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS) -> ByteNetwork:
    """Fit a network by Adam on windows (n, WINDOW) and the numbers of their languages."""
    rng = np.random.default_rng(7)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    net = ByteNetwork(languages, normal(256, EMBEDDING, scale=0.5),
                      [normal(w, EMBEDDING, FILTERS, scale=0.4) for w in WIDTHS],
                      [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                      normal(FILTERS * len(WIDTHS), len(languages), scale=0.1), np.zeros(len(languages), np.float32))
    share = np.bincount(labels, minlength=len(languages)) * len(languages) / len(labels)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 128):
            part = order[start:start + 128]
            x, rows = windows[part], np.arange(len(part))
            pooled, places = [], []
            for filters, shift in zip(net.filters, net.shifts):
                tables = net.embedding @ filters
                response = sum(tables[j][x[:, j:j + SPAN]] for j in range(len(filters)))
                places.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0] + shift)
            hidden = np.concatenate(pooled, axis=1)
            active = np.maximum(hidden, 0)
            error = _softmax(active @ net.weights + net.bias)
            error[rows, labels[part]] -= 1
            error /= (share[labels[part]] * len(part))[:, None]
            back = (error @ net.weights.T) * (hidden > 0)
            d_embedding = np.zeros_like(net.embedding)
            d_filters, d_shifts = [], []
            for k, (filters, place) in enumerate(zip(net.filters, places)):
                own = back[:, k * FILTERS:(k + 1) * FILTERS].astype(np.float32)
                change = np.zeros_like(filters)
                for j in range(len(filters)):
                    codes = x[rows[:, None], place + j]
                    change[j] = np.einsum("bf,bfe->ef", own, net.embedding[codes])
                    np.add.at(d_embedding, codes, own[:, :, None] * filters[j].T[None])
                d_filters.append(change)
                d_shifts.append(own.sum(axis=0))
            gradients = [d_embedding, *d_filters, *d_shifts, active.T @ error + 1e-4 * net.weights, error.sum(axis=0)]
            step += 1
            for parameter, gradient, (mean, square) in zip(net.parameters(), gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                parameter -= (0.004 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
                              ).astype(np.float32)
    return net


class Classifier:
    """A trained network with its filters unrolled into tables of responses to two bytes in a row.

    ``tables[k]`` holds what bytes 2k and 2k + 1 of every filter add for each pair of values.  Filters are
    ordered by width, so a later table covers the last columns only.
    """

    def __init__(self, net: ByteNetwork):
        self.net, self.shift, self.tables = net, np.concatenate(net.shifts), []
        for j in range(0, max(WIDTHS), 2):
            parts = []
            for filters in net.filters:
                if j < len(filters):
                    own = np.zeros((2, 256, FILTERS), np.float32)
                    own[:len(filters[j:j + 2])] = net.embedding @ filters[j:j + 2]
                    parts.append((own[0][:, None] + own[1][None]).reshape(65_536, FILTERS))
            self.tables.append((j, np.concatenate(parts, axis=1)))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for start in range(0, len(windows), 32):
            x = windows[start:start + 32].astype(np.intp)
            pairs = (x[:, :-1] << 8) | x[:, 1:]
            response = self.tables[0][1].take(pairs[:, :SPAN], axis=0)
            for j, table in self.tables[1:]:
                response[:, :, -table.shape[1]:] += table.take(pairs[:, j:j + SPAN], axis=0)
            pooled = response.max(axis=1) + self.shift
            out.append(_softmax(np.maximum(pooled, 0) @ self.net.weights + self.net.bias))
        return np.concatenate(out)


def fit_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on ``doc_id, text, lang``; rows without a text or language are left out.

    Up to about ``docs_per_language`` documents of each language give one window each, at a place that
    depends on the doc_id.  Returns None when no document is labelled.
    """
    usable = docs.select("doc_id", F.encode(F.col("text").cast("string"), "UTF-8").alias("data"),
                         F.col("lang").cast("string").alias("lang")).where("length(data) > 0 and lang is not null")
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.lit(1), F.length("data") - WINDOW + 1))
    rows = per_class_sample(usable, "lang", docs_per_language).select(
        "doc_id", "lang", F.substring("data", place.cast("int") + 1, F.lit(WINDOW)).alias("data")).collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (row["doc_id"] is None, row["doc_id"], row["data"]))
    languages = sorted({row["lang"] for row in rows})
    return train(np.concatenate([windows_of(bytes(row["data"])) for row in rows]),
                 np.array([languages.index(row["lang"]) for row in rows]), languages)


def _predict(net: ByteNetwork | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(net) if net else None
        for batch in bounded_slices(batches, max_bytes=1 << 20):
            names, scores = [], []
            texts = batch.column("text").to_pylist()
            lettered = [any(map(str.isalpha, text or "")) for text in texts]
            if classifier and any(lettered):
                own = [windows_of(text.encode()) for text, use in zip(texts, lettered) if use]
                starts = np.cumsum([0, *map(len, own)])[:-1]
                chances = classifier.probabilities(np.concatenate(own))
                means = iter(np.add.reduceat(chances, starts) / np.array([len(w) for w in own])[:, None])
            for use in lettered:
                mean = next(means) if use and classifier else None
                names.append(UNKNOWN if mean is None else net.languages[int(mean.argmax())])
                scores.append(0.0 if mean is None else min(1.0, float(mean.max())))
            yield pa.record_batch([batch.column("doc_id"), pa.array(names), pa.array(scores, pa.float64())],
                                  ["doc_id", "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``.  Null texts and texts without a letter are
    ``und`` with score 0, and so is every text if the network had nothing to learn from."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _predict(net), "doc_id bigint, lang_pred string, score double")
