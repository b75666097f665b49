"""Quality classifier: a small convolutional network over the bytes of a text.

Each byte has a learned vector. Filters look at chunks of 16 bytes that overlap by half and cover the
whole text; every filter keeps its strongest response anywhere in the text (max-pooling), and a
dense layer turns those into one probability. The forward pass and the training are plain numpy.

A text of any length is read in pieces that overlap by half a chunk, so memory stays bounded and no
chunk is missed. Only the text is an input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendertrace.llm.frames import by_bytes

STEP = 8  # a chunk is two steps wide and begins one step after the last
PIECE = 1 << 18  # bytes of a text that are held as filter responses at a time


@dataclass
class Network:
    """Weights: byte vectors, the filters' two halves and biases, the hidden layer and the output."""

    bytes_: np.ndarray
    first: np.ndarray
    second: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def initial(cls, filters: int = 48, width: int = 6, hidden: int = 16, seed: int = 11) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        n = width * STEP
        return cls(draw(0.5, 256, width), draw(n**-0.5, n, filters), draw(n**-0.5, n, filters), np.zeros(filters, np.float32),
                   draw(filters**-0.5, filters, hidden), np.zeros(hidden, np.float32), draw(hidden**-0.5, hidden), np.zeros(1, np.float32))

    def responses(self, blocks: np.ndarray) -> np.ndarray:
        """Filter responses of the chunks that begin at each block of ``STEP`` bytes but the last."""
        x = self.bytes_[blocks].reshape(len(blocks), -1)
        return x[:-1] @ self.first + x[1:] @ self.second

    def combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From the strongest responses of each text: activations, hidden activations and the logit."""
        active = np.maximum(pooled + self.bias, 0)
        hidden = np.maximum(active @ self.hidden + self.hidden_bias, 0)
        return active, hidden, hidden @ self.out + self.out_bias[0]


def as_blocks(text: np.ndarray) -> np.ndarray:
    """The bytes in rows of ``STEP``, padded with zeros, with two rows at least."""
    rows = max(2, -(-len(text) // STEP))
    out = np.zeros(rows * STEP, np.uint8)
    out[: len(text)] = text
    return out.reshape(rows, STEP)


def pooled(net: Network, texts: list[np.ndarray]) -> np.ndarray:
    """The strongest response of every filter in each text."""
    strongest = np.full((len(texts), len(net.bias)), -np.inf, np.float32)
    held, owners, size = [], [], 0

    def flush() -> None:
        # One pass over many short texts; chunks across the border of two texts are left out.
        scores = net.responses(np.concatenate(held))
        stops = np.cumsum([len(h) for h in held])
        starts = stops - [len(h) for h in held]
        bounds = np.stack([starts, stops - 1], axis=1).ravel()
        best = np.maximum.reduceat(scores, bounds[:-1] if bounds[-1] >= len(scores) else bounds, axis=0)[::2]
        np.maximum.at(strongest, owners, best)

    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - STEP), PIECE):
            held.append(as_blocks(text[at : at + PIECE + STEP]))
            owners.append(i)
            size += held[-1].size
            if size >= PIECE:
                flush()
                held, owners, size = [], [], 0
    if held:
        flush()
    return strongest


def scores(net: Network, texts: list[np.ndarray]) -> np.ndarray:
    if not texts:
        return np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(net.combine(pooled(net, texts))[2].astype(np.float64), -30, 30)))


def fit(texts: list[bytes], good: list[int], rounds: int = 12, batch: int = 32, rate: float = 0.003, seed: int = 5) -> Network:
    """Train by Adam on the log loss; the gradient of a filter flows to the one chunk it responded to most.

    Without texts, the network stays as it begins.
    """
    net, rng = Network.initial(), np.random.default_rng(seed)
    names = [f.name for f in fields(Network)]
    moments = {n: (np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))) for n in names}
    blocks, target, t = [as_blocks(np.frombuffer(x, np.uint8)) for x in texts], np.asarray(good, np.float32), 0
    for round_ in range(rounds if texts else 0):
        for some in np.array_split(rng.permutation(len(blocks)), -(-len(blocks) // batch)):
            at, best = [], []
            for i in some:
                response = net.responses(blocks[i])
                at.append(response.argmax(axis=0))
                best.append(response.max(axis=0))
            active, hidden, logit = net.combine(np.stack(best))
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target[some]) / len(some)
            to_hidden = np.outer(error, net.out) * (hidden > 0)
            to_filter = (to_hidden @ net.hidden.T) * (active > 0)
            chunks = [np.stack([blocks[i][a + half] for i, a in zip(some, at, strict=True)]) for half in (0, 1)]
            grad = {"out": hidden.T @ error, "out_bias": error.sum(keepdims=True), "hidden": active.T @ to_hidden,
                    "hidden_bias": to_hidden.sum(0), "bias": to_filter.sum(0), "bytes_": np.zeros_like(net.bytes_)}
            for name, chunk in zip(("first", "second"), chunks, strict=True):
                seen = net.bytes_[chunk].reshape(*chunk.shape[:2], -1)
                grad[name] = np.einsum("bk,bkn->nk", to_filter, seen)
                back = to_filter[:, :, None] * getattr(net, name).T[None]
                np.add.at(grad["bytes_"], chunk.ravel(), back.reshape(-1, net.bytes_.shape[1]))
            t += 1
            step = rate * (1 - round_ / rounds)
            for name in names:
                mean, square = moments[name]
                mean += 0.1 * (grad[name] - mean)
                square += 0.001 * (grad[name] ** 2 - square)
                getattr(net, name)[...] -= step * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return net


def examples(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int = 1500, most_bytes: int = 1 << 16) -> tuple[list[bytes], list[int]]:
    """Up to ``per_class`` labelled texts of each class, those with the smallest hash of their key.

    Bounded so that training fits on one machine: longer texts than ``most_bytes`` aren't trained on.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_k"), F.col(label).alias("_y"))
    drawn = None
    for y in (0, 1):
        # Twice the number, for texts that turn out null or too long.
        part = known.where(F.col("_y") == y).orderBy(F.xxhash64("_k"), "_k").limit(2 * per_class)
        drawn = part if drawn is None else drawn.unionAll(part)
    usable = docs.select(F.col(key).alias("_k"), F.col(text).cast("binary").alias("_t")).where(F.octet_length("_t") <= most_bytes)
    rows = [
        r for y in (0, 1)
        for r in usable.join(F.broadcast(drawn.where(F.col("_y") == y)), "_k").orderBy(F.xxhash64("_k"), "_k").limit(per_class).collect()
    ]
    return [bytes(r["_t"]) for r in rows], [int(r["_y"]) for r in rows]


def scored(docs: DataFrame, net: Network, column: str, text: str = "text") -> DataFrame:
    """``docs`` with the probability in ``column`` that a text is of good quality; null texts count as empty."""
    kept = [c for c in docs.columns if c.lower() != column.lower()]
    frame = docs.select(*kept)
    schema = T.StructType([*frame.schema, T.StructField(column, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, text, 16 << 20):
            data = part.column(text).cast(pa.large_binary()).fill_null(b"")
            _, offsets, values = data.buffers()
            at = np.frombuffer(offsets, np.int64)[data.offset : data.offset + len(data) + 1]
            raw = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
            found = scores(net, [raw[a:b] for a, b in zip(at[:-1], at[1:], strict=True)])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.float64())], names=[*part.schema.names, column])

    return frame.mapInArrow(score, schema)
