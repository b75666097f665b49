"""Removing long passages that occur more than once in a corpus, byte by byte.

A byte is removed when it lies in a string of ``least`` bytes that also starts somewhere else, in the
same document or in another one. All strings are judged on the input.

Equal strings are brought together by anchors: in each string, the 256-byte gram with the smallest hash.
Equal strings have equal anchors, so only texts around equal grams need comparing, and anchors whose
whole surroundings are equal are compared once. The surroundings of the rest are indexed by a
Burrows-Wheeler transform. Extending intervals of its suffixes backwards, breadth first, finds the places
where neighbouring suffixes part after 0, 1, 2, ... symbols; the search stops at the wanted length, and
neighbours that it has not parted by then share a string of that length.

Passages of a number of words are found in the same way, in texts whose words are replaced by codes of
equal length. There a run of words is a string of fixed length, however long its words are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendertrace.llm.frames import by_bytes, expanded, fresh, squeezed
from tendertrace.plans.workspace import stored

GRAM = 256
PIECE = 3 << 20  # bytes of one text that are hashed at a time
ODD = np.uint64(0x9E3779B97F4A7C15)
CODE = 10  # bytes that stand for a word


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


OF_BYTE = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x51ED27))


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array and each suffix's rank. The last symbol must occur only once.

    Ranks by the first symbols are refined by the ranks of what follows, over twice the length each time;
    only suffixes that are still equal are sorted again.
    """
    n, length = len(symbols), 1
    order = np.argsort(symbols, kind="stable")
    new = np.append(True, symbols[order][1:] != symbols[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    alone = new & np.append(new[1:], True)
    tied = order[~alone]
    while len(tied):
        key = rank[tied] * n + rank[np.minimum(tied + length, n - 1)]
        turn = np.argsort(key, kind="stable")
        tied, key = tied[turn], key[turn]
        old, at = rank[tied], np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        new = np.append(True, key[1:] != key[:-1])
        rank[tied] = old + np.maximum.accumulate(np.where(new, at, 0)) - group
        tied, length = tied[~(new & np.append(new[1:], True))], length * 2
    order[rank] = np.arange(n)
    return order, rank


def repeated_starts(symbols: np.ndarray, least: int) -> np.ndarray:
    """Where strings of ``least`` symbols begin that also begin elsewhere; the last symbol must be unique."""
    n = len(symbols)
    order, rank = suffix_order(symbols)
    before = order - 1  # the first suffix is preceded by the last symbol
    transform, extended = symbols[before], rank[before]
    by_symbol = np.argsort(transform, kind="stable")
    same = transform[by_symbol][1:] == transform[by_symbol][:-1]
    previous = np.full(n, -1)
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    # parted[i]: suffixes i - 1 and i, in order, differ within the symbols looked at so far.
    parted = np.ones(n + 1, bool)
    parted[1:n] = symbols[order[1:]] != symbols[order[:-1]]
    new = np.flatnonzero(parted[:n])
    for _ in range(least - 1):
        if not len(new):
            break
        edges = np.flatnonzero(parted)
        sizes = edges[np.searchsorted(edges, new, side="right")] - new
        begins = np.repeat(new, sizes)
        inside = begins + np.arange(len(begins)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # A symbol's first suffix in an interval is parted from its last one before it, once extended by the symbol.
        first = extended[inside[previous[inside] < begins]]
        new = np.unique(first[~parted[first]])
        parted[new] = True
    found = np.empty(n, bool)
    found[order] = ~(parted[:-1] & parted[1:])
    return found


def anchors(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, gram hashes and hashes of the surroundings of the anchors of all strings of ``least`` bytes.

    The surroundings are all strings of that length that hold the gram. The leftmost gram wins a tie.
    """
    window, found = least - GRAM + 1, []
    for start in range(0, max(0, len(text) - least + 1), PIECE):
        stop = min(start + PIECE, len(text) - least + 1)  # of the strings that begin in this piece
        low, high = start - window, stop + least + window
        hashes = np.zeros(high - low, np.uint64)
        hashes[max(0, -low) : len(text) - low] = OF_BYTE[text[max(0, low) : high]]
        length, of_gram = 1, hashes
        while length < 512:
            longer = hashes * np.uint64(3)
            longer[:-length] += hashes[length:]
            hashes, length = _mixed(longer), length * 2
            if length == GRAM:
                of_gram = hashes
        own = np.arange(len(hashes), dtype=np.uint64)
        smallest, length = ((of_gram & ~np.uint64(0x7FFFFF)) | own)[window : stop - low + window - 1], 1
        while length * 2 <= window:
            smallest, length = np.minimum(smallest[:-length], smallest[length:]), length * 2
        rest = window - length
        smallest = np.minimum(smallest[: len(smallest) - rest], smallest[rest:])
        at = np.unique(smallest & np.uint64(0x7FFFFF)).astype(np.int64)
        around = _mixed(hashes[at - window + 1] * np.uint64(5) + hashes[at + GRAM + window - 1 - 512])
        found.append((at + low, of_gram[at], around))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at, gram, around = map(np.concatenate, zip(*found, strict=True))
    at, once = np.unique(at, return_index=True)
    return at, gram[once], around[once]


def _bytes_of(texts: pa.Array) -> list[np.ndarray]:
    data = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = data.buffers()
    at = np.frombuffer(offsets, np.int64)[data.offset : data.offset + len(data) + 1]
    raw = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    return [raw[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


def numbered(docs: DataFrame, key: str, row: str) -> DataFrame:
    """``docs`` with a column ``row`` that tells all rows apart: the key, or other numbers if keys are null or repeated."""
    if docs.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
        return docs.withColumn(row, F.col(key).cast("long"))
    # Stored, as each reading could number them differently.
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")


def repeated_spans(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 400, pool: int = 1_700_000,
    coded: Callable[[pa.Array], pa.Array] = lambda texts: texts, most: int = 8 << 20,
) -> DataFrame:
    """Per document with repeated strings, ``doc`` and ``spans``: structs of ``start`` and ``stop`` in bytes.

    Spans may overlap. ``key`` is a whole number that tells documents apart; rows without one are left out.
    ``least`` is between 257 and 511. About ``pool`` bytes of surroundings are indexed together. Strings are
    those of the ``coded`` texts, which are made from about ``most`` bytes of text at a time where they are
    needed: codes can be far longer than texts, so only texts are shuffled.
    """
    window = least - GRAM + 1
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", most):
            found = [anchors(x, least) for x in _bytes_of(coded(part.column("text")))]
            doc = np.repeat(part.column("doc").to_numpy(), [len(f[0]) for f in found])
            at, gram, around = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)), pa.array(doc), pa.array(at)],
                names=["gram", "around", "doc", "at"],
            )

    places = stored(texts.where(F.col("text").isNotNull()).mapInArrow(anchor, "gram long, around long, doc long, at long"), "text-anchors")
    classes = places.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("one"))
    grams = places.groupBy("gram").agg(F.count("*").alias("all"), F.min("around").alias("low"), F.max("around").alias("high")).where("all > 1")
    # Whole surroundings that occur again: every string in them is repeated.
    whole = stored(grams.join(classes, "gram").select("gram", "around", "n", "one", (F.col("low") != F.col("high")).alias("mixed")), "anchor-classes")
    again = places.join(whole.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "doc", (F.col("at") - window + 1).alias("start"), (F.col("at") + GRAM + window - 1).alias("stop")
    )
    wanted = whole.where("mixed").groupBy("one.doc").agg(F.collect_list(F.struct("one.at", "gram", "n")).alias("wanted"))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What stands before and after each wanted gram; what lies beyond the ends of the text is zero for now."""
        for part in expanded(batches, "text", "bytes", most):
            rows = {"gram": [], "doc": [], "at": [], "n": [], "size": [], "sides": []}
            for doc, raw, asked in zip(part.column("doc").to_pylist(), _bytes_of(coded(part.column("text"))), part.column("wanted").to_pylist(), strict=True):
                padded = bytes(window) + raw.tobytes() + bytes(window)
                for x in asked:
                    a = x["at"] + window
                    rows["sides"].append(padded[a - window + 1 : a] + padded[a + GRAM : a + GRAM + window - 1])
                    for name, value in (("gram", x["gram"]), ("doc", doc), ("at", x["at"]), ("n", x["n"]), ("size", len(raw))):
                        rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([*((c, pa.int64()) for c in list(rows)[:5]), ("sides", pa.binary())]))

    around = squeezed(texts, "text", "bytes").join(wanted, "doc").mapInArrow(surround, "gram long, doc long, at long, n long, size long, sides binary")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Spans of the surroundings that occur once, from their strings that occur elsewhere in the pool."""
        m, side = len(rows), window - 1
        sides = np.frombuffer(b"".join(rows["sides"]), np.uint8).reshape(m, 2 * side)
        symbols = np.empty((m, 2 * window), np.int64)
        symbols[:, :side], symbols[:, side + 1 : -1] = sides[:, :side], sides[:, side:]
        symbols[:, side] = 256 + rows["gram"].factorize()[0]  # the gram that they share is one symbol
        symbols[:, -1] = 256 + m + np.arange(m)
        # Places beyond the ends of a text equal nothing, not even each other.
        place = rows["at"].to_numpy()[:, None] + np.concatenate([np.arange(-side, 0), [0], np.arange(GRAM, GRAM + side), [0]])
        beyond = (place < 0) | (place >= rows["size"].to_numpy()[:, None])
        symbols[beyond] = 256 + 2 * m + np.arange(np.count_nonzero(beyond))
        starts = repeated_starts(symbols.ravel(), window).reshape(m, -1)[:, :window]
        first = rows["at"].to_numpy()[:, None] - side + np.arange(window)
        starts = starts & (first >= 0) & (first + least <= rows["size"].to_numpy()[:, None]) & (rows["n"].to_numpy() == 1)[:, None]
        edges = np.diff(np.pad(starts, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, begin), end = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
        return pd.DataFrame({"doc": rows["doc"].to_numpy()[row], "start": first[row, 0] + begin, "stop": first[row, 0] + end - 1 + least})

    pools = max(1, whole.where("mixed").count() * 2 * window // pool)
    partly = around.groupBy(F.pmod(F.xxhash64("gram"), F.lit(pools))).applyInPandas(compare, "doc long, start long, stop long")
    return again.unionByName(partly).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def word_codes(texts: pa.Array) -> pa.Array:
    """For each text, the codes of its words (parted by ASCII white space) in a row."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = split.flatten().dictionary_encode()
    names, which = words.dictionary, words.indices.to_numpy(zero_copy_only=False)
    own = pd.util.hash_array(names.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    codes = np.column_stack([x.astype("<u8").view(np.uint8).reshape(-1, 8) for x in (own, _mixed(own))])[:, :CODE]
    filled = (pc.binary_length(names).to_numpy(zero_copy_only=False) > 0)[which]
    ends = np.append(0, np.cumsum(filled))[split.offsets.to_numpy()] * CODE
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(codes[which[filled]].tobytes())])


def repeated_word_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 51) -> DataFrame:
    """Like ``repeated_spans`` for runs of ``least`` words (26 to 51); ``start`` and ``stop`` count words."""
    # Strings that begin within a code are no runs of words.
    words = F.transform("spans", lambda s: F.struct(F.ceil(s["start"] / CODE).alias("start"), F.floor((s["stop"] - least * CODE) / CODE + least).alias("stop")))
    found = repeated_spans(docs, key, text, least * CODE, coded=word_codes, most=2 << 20).select("doc", F.filter(words, lambda s: s["stop"] - s["start"] >= least).alias("spans"))
    return found.where(F.size("spans") > 0)


def _in_bytes(raw: np.ndarray, spans: list[dict]) -> list[dict]:
    """Spans of words as spans of bytes, from the first word's first byte to the last word's last one."""
    inside = np.pad((raw != 32) & ((raw < 9) | (raw > 13)), 1).astype(np.int8)
    edges = np.diff(inside)
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    last = len(begins)
    return [{"start": int(begins[max(0, s["start"])]), "stop": int(ends[min(last, s["stop"]) - 1])} for s in spans]


def without_spans(docs: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text", words: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    With ``words``, the spans count words, and what is kept is text again. Null texts are empty. Columns of
    ``docs`` with these names are replaced.
    """
    names = {"kept": T.BinaryType(), "n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType()}
    frame = docs.drop(*names)
    columns = [*frame.columns, *names]
    size = fresh(frame, "_size")
    joined = squeezed(frame, text, size).join(spans.select(F.col("doc").alias("_doc"), F.col("spans").alias("_spans")), F.col(key) == F.col("_doc"), "left").drop("_doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in expanded(batches, text, size, 8 << 20):
            found = []
            for raw, removed in zip(_bytes_of(part.column(text)), part.column("_spans").to_pylist(), strict=True):
                depth = np.zeros(len(raw) + 1, np.int32)
                if removed:
                    removed = _in_bytes(raw, removed) if words else removed
                    np.add.at(depth, [max(0, s["start"]) for s in removed], 1)
                    np.add.at(depth, [min(len(raw), s["stop"]) for s in removed], -1)
                gone = np.cumsum(depth)[:-1] > 0
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                found.append((raw[~gone].tobytes(), len(raw), int(gone.sum()), runs))
            values = [pa.array(x, t) for x, t in zip(zip(*found, strict=True), (pa.binary(), *[pa.int64()] * 3), strict=True)]
            given = [c for n, c in zip(part.schema.names, part.columns, strict=True) if n not in ("_spans", size)]
            yield pa.RecordBatch.from_arrays([*given, *values], names=columns)

    return joined.mapInArrow(cut, T.StructType([*frame.schema, *(T.StructField(n, t) for n, t in names.items())]))
