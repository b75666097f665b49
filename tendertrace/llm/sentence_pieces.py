"""Encoding texts with the pieces of a SentencePiece model, and decoding them exactly.

An encoding is the way to cut the text into pieces whose scores have the largest sum. An Aho-Corasick
automaton over all pieces reads the text once; at each position its output links give every piece that
ends there, and each of them may improve the best score up to that position (Viterbi). Characters that no
piece covers are written as bytes.

Every character is restored by decoding, also the model's own space sign when a text contains it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tendertrace.llm.frames import by_bytes

SPACE = "▁"  # stands for a blank in pieces
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """The pieces of a model file with byte pieces, ready to encode and decode."""

    def __init__(self, model_file: str, remembered: int = 1_000_000):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.automaton, self.text_of, self.byte_ids, worst = ahocorasick.Automaton(), [b""] * len(ids), {}, 0.0
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.text_of[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.automaton.add_word(piece, (len(piece), i, model.get_score(i)))
                self.text_of[i] = piece.replace(SPACE, " ").encode()
                worst = min(worst, model.get_score(i))
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no pieces for single bytes, so it can't restore every text")
        self.automaton.make_automaton()
        self.unknown = worst - UNKNOWN_PENALTY
        self.single = {w for w in self.automaton.keys() if len(w) == 1}
        # No piece goes on after a word or across a line break, so such parts are encoded apart and remembered.
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", w) for w in self.automaton.keys()):
            raise ValueError("the model has pieces that reach over the end of a word")
        self.text_of = pa.array(self.text_of, pa.binary())
        self.parts, self.known, self.remembered = re.compile(r"\n| *[^ \n]+| +"), {}, remembered

    def best(self, part: str) -> list[int]:
        """The best pieces of a text whose blanks are written as ``SPACE``."""
        if not self.single.issuperset(part):
            return self.best_with_bytes(part)
        n = len(part)
        score, start, piece = [0.0] + [-np.inf] * n, [0] * (n + 1), [0] * (n + 1)
        for last, (length, i, gain) in self.automaton.iter(part):
            end = last + 1
            total = score[end - length] + gain
            if total > score[end]:
                score[end], start[end], piece[end] = total, end - length, i
        ids = []
        while n:
            ids.append(piece[n])
            n = start[n]
        ids.reverse()
        return ids

    def best_with_bytes(self, part: str) -> list[int]:
        """The same for a text with characters that are no pieces themselves."""
        n = len(part)
        score, start, piece = [0.0] + [-np.inf] * n, [0] * (n + 1), [-1] * (n + 1)
        single, done = [False] * (n + 1), 0

        def bridge(to: int) -> int:
            """Positions up to ``to`` have seen all their pieces: characters without one go by bytes."""
            for i in range(done + 1, to + 1):
                if not single[i] and score[i - 1] + self.unknown > score[i]:
                    score[i], start[i], piece[i] = score[i - 1] + self.unknown, i - 1, -1
            return max(done, to)

        for last, (length, i, gain) in self.automaton.iter(part):
            if last > done:
                done = bridge(last)
            end = last + 1
            begin = end - length
            single[end] |= length == 1
            if score[begin] + gain > score[end]:
                score[end], start[end], piece[end] = score[begin] + gain, begin, i
        bridge(n)
        ids, at = [], n
        while at:
            ids += [piece[at]] if piece[at] >= 0 else [self.byte_ids[b] for b in reversed(part[start[at] : at].encode())]
            at = start[at]
        return ids[::-1]

    def encode(self, text: str) -> array:
        """Ids of the text with a blank put before it; an empty text has none."""
        known, ids = self.known, array("i")
        if not text:
            return ids
        for part in self.parts.findall(f" {text}"):
            found = known.get(part)
            if found is None:
                found, *others = [self.best(x.replace(" ", SPACE)) for x in part.split(SPACE)]
                for more in others:  # the text has the sign itself
                    found = [*found, *(self.byte_ids[b] for b in SPACE.encode()), *more]
                if len(known) >= self.remembered:
                    known.clear()
                known[part] = found = array("i", found)
            ids += found
        return ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Lists of ids; null for null texts."""
        ids, ends = array("i"), [0]
        for text in texts.to_pylist():
            ids += self.encode(text)
            ends.append(len(ids))
        missing = texts.is_null()
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
        return pc.if_else(missing, None, lists) if texts.null_count else lists

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """The texts that lists of ids stand for; null for null lists."""
        pieces = self.text_of.take(ids.flatten())
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
        # Pieces lie one after the other, so a text's bytes begin where those of its first piece do.
        starts = np.frombuffer(pieces.buffers()[1], np.int32)[ends] if len(pieces) else ends
        raw = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts), pieces.buffers()[2]])
        texts = pc.utf8_slice_codeunits(raw.cast(pa.string()), 1)
        return pc.if_else(ids.is_null(), None, texts) if ids.null_count else texts


def _mapped(docs: DataFrame, source: str, column: str, kind: T.DataType, model_file: str, method: str) -> DataFrame:
    frame = docs.select(*[c for c in docs.columns if c.lower() != column.lower()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        parts = by_bytes(batches, source, 4 << 20) if method == "encode_all" else (b.slice(i, 500) for b in batches for i in range(0, len(b), 500))
        for part in parts:
            found = getattr(model, method)(part.column(source))
            yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, column])

    return frame.mapInArrow(run, T.StructType([*frame.schema, T.StructField(column, kind)]))


def encoded(docs: DataFrame, model_file: str, text: str = "text", column: str = "ids") -> DataFrame:
    """``docs`` with the ids of each text; null for null texts, none for empty ones."""
    return _mapped(docs, text, column, T.ArrayType(T.IntegerType()), model_file, "encode_all")


def decoded(docs: DataFrame, model_file: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """``docs`` with the text that each row of ids stands for; null for null ids."""
    return _mapped(docs, ids, column, T.StringType(), model_file, "decode_all")
