"""Finding faults in chat conversations and repairing their structure with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Every turn gets at most one fault, the first that applies: *blank* (nothing but white space),
*duplicate* (role and text seen earlier in the conversation) or *truncated* (it doesn't end a sentence).

Edits are written as letters, one per turn and inserted turn: ``K`` keeps a turn (free), ``R`` gives it the
role user or assistant (1), ``D`` deletes it (2) and ``I`` inserts an empty turn of either role (5). Blank and
duplicate turns must go; a truncated turn that stays costs 5 more. Of the cheapest edits, those whose letters
come first in ASCII order are taken.

How far the result is complete is a state of four: nothing yet, after the system turn, after a user turn,
after an assistant turn. A turn turns costs by state into costs by state, which is a matrix over (min, +). Equal
turns in a row are advanced together by powers of their matrix, which are shared between conversations and
also hold the letters, so the choices can be read off at the end.

Null roles and texts count as one space. Turns are ordered by number (nulls first), then role, then text. Rows
with a null key form one conversation. Other columns are ignored; an empty table has no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
AFTER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the state after one more turn of a pair
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

Way = tuple[float, str]  # what edits cost, and their letters


@lru_cache(maxsize=4096)
def transition(symbol: str, power: int) -> tuple[tuple[Way, ...], ...]:
    """The cheapest ways from state to state over ``2 ** power`` turns of one kind.

    ``symbol`` is the initial of a turn's role (``o`` for other ones), in upper case if the turn is truncated,
    or ``b`` or ``d`` for a blank or duplicate turn.
    """
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(_advanced(row, half)) for row in half)
    ways = [[(inf, "")] * 4 for _ in STATES]
    for start in STATES:
        state, inserted = start, 0
        while inserted < 3:  # a third inserted turn leads back to a state seen before
            moves = [(state, DELETE, "D")]
            if symbol not in "bd":
                more = TRUNCATED * symbol.isupper()
                moves.append((AFTER[state], REROLE + more, "R"))
                kept = {"s": SYSTEM if state == NOTHING else None, "u": USER, "a": ASSISTANT}.get(symbol.lower())
                if kept is not None and kept in (SYSTEM, AFTER[state]):
                    moves.append((kept, KEEP + more, "K"))
            for end, cost, letter in moves:
                ways[start][end] = min(ways[start][end], (INSERT * inserted + cost, "I" * inserted + letter))
            state, inserted = AFTER[state], inserted + 1
    return tuple(map(tuple, ways))


def _advanced(ways: tuple[Way, ...] | list[Way], matrix: tuple[tuple[Way, ...], ...]) -> list[Way]:
    return [min((ways[m][0] + matrix[m][end][0], ways[m][1] + matrix[m][end][1]) for m in STATES) for end in STATES]


def _powers(length: int) -> list[int]:
    return [k for k in range(length.bit_length()) if length >> k & 1]


def cheapest_edits(symbols: str) -> Way:
    """Cost and letters of the cheapest edits of a conversation, given as one symbol per turn."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    left = [0, 2 * INSERT, INSERT, 0]  # what completing the result costs from each state, after all turns
    lefts = [left]
    for symbol, length in reversed(runs):
        for k in _powers(length):
            matrix = transition(symbol, k)
            left = [min(matrix[start][end][0] + left[end] for end in STATES) for start in STATES]
        lefts.append(left)
    cost, state, letters = lefts.pop()[NOTHING], NOTHING, []
    for symbol, length in runs:
        ways = [(0, "") if s == state else (inf, "") for s in STATES]
        for k in _powers(length):
            ways = _advanced(ways, transition(symbol, k))
        left = lefts.pop()
        _, chosen, state = min((ways[end][0] + left[end], ways[end][1], end) for end in STATES)
        letters.append(chosen)
    letters.append({SYSTEM: "II", USER: "I"}.get(state, ""))
    return int(cost), "".join(letters)


remembered_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


def _turns(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    return conversations.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"),
    )


def repairs(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults and its cheapest edits.

    Returns ``key`` under its name, ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours other than system-user, user-assistant and
    assistant-user, by initials), ``cost`` and ``audit`` (the letters of the edits).
    """
    turns = _turns(conversations, key, turn, role, text).repartition("key")
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    order = ["turn", "role", "text"]
    before = Window.partitionBy("key").orderBy(*order)
    end = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(end == "", "b").when(F.col("again"), "d").when(F.right(end, F.lit(1)).isin(".", "!", "?"), known).otherwise(F.upper(known))
    pair = F.concat(F.lag(initial).over(before), initial)
    rows = (
        turns.withColumn("again", again)
        .select(
            "key", *order, symbol.alias("symbol"), (F.row_number().over(before) == 1).alias("first"),
            F.greatest(F.col("turn") - F.lag("turn").over(before) - 1, F.lit(0)).cast("long").alias("gaps"),
            (~pair.isin("su", "ua", "au")).cast("long").alias("illegal"),
        )
        .sortWithinPartitions("key", *order)
        .select("key", "symbol", "first", F.coalesce("gaps", F.lit(0)).alias("gaps"), F.coalesce("illegal", F.lit(0)).alias("illegal"))
    )
    schema = T.StructType([rows.schema["key"], *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("audit", T.StringType())])
    arrow = to_arrow_schema(schema)

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turns arrive in order; a conversation may go on in the next batch."""
        whose, symbols, gaps, illegal = None, [], 0, 0
        for batch in batches:
            done, first = [], batch.column("first").to_numpy(zero_copy_only=False)
            letters = "".join(batch.column("symbol").to_pylist())
            edges = sorted({0, *np.flatnonzero(first).tolist(), batch.num_rows})
            more = [np.add.reduceat(batch.column(c).to_numpy(), edges[:-1]).tolist() if batch.num_rows else [] for c in ("gaps", "illegal")]
            for a, b, new_gaps, new_illegal in zip(edges, edges[1:], *more, strict=False):
                if first[a]:
                    if symbols:
                        done.append(_row(whose, "".join(symbols), gaps, illegal))
                    whose, symbols, gaps, illegal = batch.column("key")[a].as_py(), [], 0, 0
                symbols.append(letters[a:b])
                gaps, illegal = gaps + new_gaps, illegal + new_illegal
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if symbols:
            yield pa.RecordBatch.from_pylist([_row(whose, "".join(symbols), gaps, illegal)], schema=arrow)

    return rows.mapInArrow(examine, schema).withColumnRenamed("key", key)


def _row(key: object, symbols: str, gaps: int, illegal: int) -> dict:
    cost, letters = remembered_edits(symbols) if len(symbols) <= 64 else cheapest_edits(symbols)
    values = (gaps, symbols.count("b"), symbols.count("d"), sum(map(symbols.count, "SUAO")), illegal, cost)
    return {"key": key, "audit": letters, **dict(zip(COUNTS, values, strict=True))}


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(key, None, None)`` where a conversation begins, then ``(key, role, text)`` for each of its repaired turns.

    Each conversation's letters arrive before its turns.
    """
    key, letters, at, before = None, "", 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal at, before
        while letters[at : at + 1] == "I":
            at, before = at + 1, "assistant" if before == "u" else "user"
            yield key, before, ""
            before = before[0]

    for batch in batches:
        for whose, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "audit", "role", "text")), strict=True):
            if audit is not None:
                yield from inserted()
                key, letters, at, before = whose, audit, 0, ""
                yield key, None, None
                continue
            yield from inserted()
            letter, at = letters[at], at + 1
            if letter != "D":
                role = role if letter == "K" else "assistant" if before == "u" else "user"
                before = role[:1]
                yield key, role, text
    yield from inserted()


def _with_letters(conversations: DataFrame, found: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    turns = _turns(conversations, key, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    letters = found.select(F.col(key).alias("key"), "audit")
    both = turns.unionByName(letters, allowMissingColumns=True)
    return both.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), "turn", "role", "text").select("key", "audit", "role", "text")


def repaired(
    conversations: DataFrame, found: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations: ``key``, ``place`` (from 0), ``role`` and ``text``.

    ``found`` comes from ``repairs`` of the same conversations.
    """
    rows = _with_letters(conversations, found, key, turn, role, text)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, place = [], 0, 0
        for whose, role, text in _edited(batches):
            if role is None:
                place = 0
                continue
            rows.append({"key": whose, "place": place, "role": role, "text": text})
            size, place = size + len(text), place + 1
            if len(rows) == 10_000 or size > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    schema = T.StructType([rows.schema["key"], T.StructField("place", T.LongType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(edit, schema).withColumnRenamed("key", key)


def repaired_digests(
    conversations: DataFrame, found: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``key`` and ``repaired_sha256``: the digest of each repaired conversation's lines ``role:text``.

    A conversation is digested turn by turn as it arrives, so its texts are never held together.
    """
    rows = _with_letters(conversations, found, key, turn, role, text)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, whose, sha, joint = [], None, None, b""
        for key, role, text in _edited(batches):
            if role is None:
                if sha:
                    done.append({"key": whose, "repaired_sha256": sha.hexdigest()})
                if len(done) == 10_000:
                    yield pa.RecordBatch.from_pylist(done, schema=arrow)
                    done = []
                whose, sha, joint = key, hashlib.sha256(), b""
            else:
                sha.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
        if sha:
            done.append({"key": whose, "repaired_sha256": sha.hexdigest()})
        yield pa.RecordBatch.from_pylist(done, schema=arrow)

    schema = T.StructType([rows.schema["key"], T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(digest, schema).withColumnRenamed("key", key)
