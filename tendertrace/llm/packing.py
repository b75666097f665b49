"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest. The pieces are then packed by
minimum bin slack: for each sequence, take the longest remaining piece and the multiset of remaining
lengths that fills the rest closest to capacity. A subset-sum table held as the bits of one integer
finds that sum, and walking back through it gives how many pieces of each length to take.

Only the lengths matter for the plan, and there are at most as many lengths as a sequence has tokens.
So the plan is made from a histogram, a pattern found once is repeated as often as the counts allow,
and the work to plan does not depend on the number of documents. Pieces find their place by their rank
among pieces of equal length; ranks are counted in many parts, so a length shared by most pieces is not
sorted in one task.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tendertrace.llm.frames import by_bytes

MARK = "<|endoftext|>"  # a special token: it can't be part of an ordinary word's encoding
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
SYMBOLS = "!#$%&()*+,./:;=?@{}~-"


def gathered(values: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the runs that follow each other in ``values`` with ``sizes``, those numbered ``which``, and their sizes."""
    lengths = sizes[which]
    shift = (np.cumsum(sizes) - sizes)[which] - (np.cumsum(lengths) - lengths)
    return values[np.arange(lengths.sum()) + np.repeat(shift, lengths)], lengths


class WordTokenizer:
    """Encodes texts by their distinct words.

    For tokenizers that drop white space and never join what it separates. If the tokenizer also ignores
    case and parts letters from the symbols after them, these are encoded apart, as far fewer are distinct.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.mark, vocabulary = self.tokenizer.token_to_id(MARK), self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.parts_symbols = all(self.encode(f"Ab1{s}{s}c").tolist() == [*self.encode("ab1"), *self.encode(f"{s}{s}c")] for s in SYMBOLS)

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def joined(self, words: list[str], simple: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has, from one call.

        Where the vocabulary marks ends of words, these tell ``simple`` words apart, which are all letters or
        all symbols. Otherwise a special token is put between the words.
        """
        if simple:
            ids = self.encode(" ".join(words))
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(words) and ends[-1] == len(ids):
                return ids, np.diff(ends, prepend=0)
        ids = self.encode(MARK.join(words) + MARK)
        between = ids == self.mark
        return ids[~between], np.diff(np.flatnonzero(between), prepend=-1) - 1

    def encoded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each has."""
        special = pc.match_substring(words, MARK[:2]).to_numpy(zero_copy_only=False)  # may hold special tokens of their own
        simple = pc.match_substring_regex(words, f"^([{LETTERS}]+|[{SYMBOLS}]+)$").to_numpy(zero_copy_only=False)
        places, ids, sizes = [], [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for mine in (simple, ~simple & ~special):
            places.append(np.flatnonzero(mine))
            some = words.take(pa.array(places[-1])).to_pylist()
            for at in range(0, len(some), 200):
                found = self.joined(some[at : at + 200], mine is simple)
                ids.append(found[0])
                sizes.append(found[1])
        places.append(np.flatnonzero(special))
        for word in words.take(pa.array(places[-1])).to_pylist():
            ids.append(self.encode(word))
            sizes.append(np.array([len(ids[-1])]))
        return gathered(np.concatenate(ids), np.concatenate(sizes), np.argsort(np.concatenate(places)))

    def encoded_apart(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same as ``encoded``, which gets only the distinct parts of the words, in lower case."""
        apart = pc.replace_substring_regex(pc.ascii_lower(words), f"([{LETTERS}0-9])([{SYMBOLS}])", r"\1 \2")
        parts = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(words, MARK[:2]), words, apart))
        coded = parts.flatten().dictionary_encode()
        ids, sizes = gathered(*self.encoded(coded.dictionary), coded.indices.to_numpy(zero_copy_only=False))
        return ids, np.diff(np.append(0, np.cumsum(sizes))[parts.offsets.to_numpy()])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text begins (with the end at last).

        Null texts have no ids.
        """
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = words.flatten().dictionary_encode()
        own = self.encoded_apart(coded.dictionary) if self.parts_symbols else self.encoded(coded.dictionary)
        ids, lengths = gathered(*own, coded.indices.to_numpy(zero_copy_only=False))
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return ids, np.append(0, np.cumsum(lengths))[bounds]


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer per process."""
    return WordTokenizer(tokenizer_file)


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer_file: str, end_id: int, most: int = 4096, digest: bool = False) -> DataFrame:
    """Each document's ids, ended by ``end_id``, in pieces of ``most`` ids and a rest.

    Returns ``key``, ``start`` (ids before the piece), ``length``, ``doc_tokens`` (ids of the document)
    and ``ids`` (unsigned 32-bit little-endian integers, one after the other), or with ``digest`` only their
    checksum ``ids_crc32``.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "start", "length", "doc_tokens", "ids_crc32" if digest else "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for part in by_bytes(batches, text, 24 << 20):
            ids, starts = tokenizer.ids(part.column(text))
            sizes = np.diff(starts) + 1
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            pieces = -(-sizes // most)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most
            length = np.minimum(most, sizes[doc] - start)
            ends = np.append(0, np.cumsum(length) * 4)
            if digest:
                data = memoryview(ids.tobytes())
                last = pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.int64())
            else:
                last = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([
                part.column(key).take(pa.array(doc)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                pa.array(sizes[doc], pa.int64()), last,
            ], names=names)

    schema = f"`{key}` {kind}, start long, length long, doc_tokens long, {names[-1]} {'long' if digest else 'binary'}"
    return docs.select(key, text).mapInArrow(cut, schema)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Of the available lengths, the largest one and the others that fill ``capacity`` closest.

    ``counts`` has how many pieces of each length there are. Bit ``s`` of ``reach`` says that some
    choice sums to ``s``. Counts are split in powers of two, so each length takes few shifts.
    """
    largest, within = max(counts), (1 << (capacity + 1)) - 1
    reach, steps = 1 << largest, []
    for length in sorted(counts, reverse=True):
        left, some = min(counts[length] - (length == largest), (capacity - largest) // length), 1
        while left > 0 and not reach >> capacity & 1:
            take = min(some, left)
            steps.append((reach, length, take))
            reach |= reach << (length * take) & within
            left, some = left - take, some * 2
        if reach >> capacity & 1:
            break
    total, chosen = reach.bit_length() - 1, Counter({largest: 1})
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] += take
    return dict(chosen)


@dataclass
class Plan:
    """Runs of equal-length pieces: those ranked ``first`` and on go to ``sequence`` and on, ``each`` per sequence."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """Sequences for all pieces counted by length in ``counts``."""
    left, used, runs, sequence = {k: v for k, v in counts.items() if v}, Counter(), [], 0
    while left:
        chosen, offset = fullest(left, capacity), 0
        times = min(left[length] // n for length, n in chosen.items())
        for length, n in sorted(chosen.items(), reverse=True):
            runs.append((length, used[length], sequence, n, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += times
    return Plan(*np.asarray(sorted(runs), np.int64).reshape(-1, 5).T)


def packed(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in the packed sequences.

    ``length`` is between 1 and ``capacity``; ``order`` names columns that tell pieces apart. Pieces
    fill a sequence without gaps from 0. ``pieces`` is read three times, so pass a stored table.
    """
    histogram = pieces.groupBy(length).count().collect()  # a row for each length: capacity rows at most
    runs = plan({r[length]: r["count"] for r in histogram}, capacity)
    parts = 32 + sum(r["count"] for r in histogram) // 1_000_000
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = dealt.groupBy(length, "_part").agg(F.count("*").alias("_n")).select(
        length, "_part",
        (F.sum("_n").over(Window.partitionBy(length).orderBy("_part")) - F.col("_n")).alias("_before"),
    )
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy(length, "_part").orderBy(*order)) - 1).join(
        before, [length, "_part"]
    ).withColumn("_rank", F.col("_rank") + F.col("_before")).select(*pieces.columns, "_rank")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        firsts = dict(enumerate(np.searchsorted(runs.length, np.arange(capacity + 2))))
        for batch in batches:
            run, rank, sizes = np.empty(len(batch), np.int64), batch.pop("_rank").to_numpy(), batch[length].to_numpy()
            for size in np.unique(sizes):
                mine, (a, b) = sizes == size, (firsts[size], firsts[size + 1])
                run[mine] = a + np.searchsorted(runs.first[a:b], rank[mine], side="right") - 1
            turn, slot = np.divmod(rank - runs.first[run], runs.each[run])
            yield batch.assign(sequence_id=runs.sequence[run] + turn, offset=runs.offset[run] + slot * sizes)

    return ranked.mapInPandas(place, T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
