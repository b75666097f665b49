"""Repairs of conversations against a search through all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np

from tendertrace.llm import conversation_repair as repair

SOLID = re.compile(r"[^\x20\x09-\x0D]")
FITS = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}


def cheapest(turns):
    """Faults, cost, letters and lines of the best edits of ``(role, text)`` turns, by trying all of them."""
    seen, faults = set(), []
    for role, text in turns:
        solid = SOLID.findall(text)
        faults.append("b" if not solid else "d" if (role, text) in seen else "t" if solid[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, inserted=0):
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        for role in ("user", "assistant"):
            if inserted < 2 and last in FITS[role[0]]:
                cost, letters, lines = best(i, role[0], inserted + 1)
                options.append((cost + 5, "I" + letters, (f"{role}:", *lines)))
        if i < len(turns):
            cost, letters, lines = best(i + 1, last)
            options.append((cost + 2, "D" + letters, lines))
            for edit, role, price in (("K", turns[i][0], 0), ("R", "user", 1), ("R", "assistant", 1)):
                if faults[i] not in ("b", "d") and last in FITS.get(role[:1], ()):
                    cost, letters, lines = best(i + 1, role[:1])
                    options.append((cost + price + 5 * (faults[i] == "t"), edit + letters, (f"{role}:{turns[i][1]}", *lines)))
        return min(options, default=(10**9, "", ()))

    return faults, *best(0, "")


def test_repairs_are_the_cheapest_edits(spark):
    rng = np.random.default_rng(3)
    conversations = {}
    for c in range(150):
        roles = rng.choice(["system", "user", "assistant", "tool", ""], rng.integers(1, 9), p=[0.15, 0.4, 0.35, 0.05, 0.05])
        conversations[c] = [(str(r), str(rng.choice(["Yes.", "No!", "Why? ", "and then", " \t", "", f"Turn {i}."]))) for i, r in enumerate(roles)]
    conversations[900] = [("user", f"Line {i}.") for i in range(70)] + [("assistant", f"Line {i}") for i in range(70)]
    rows = [(c, i * 2, r, t, "other") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string").repartition(5)
    found = repair.repairs(df).cache()
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repaired_digests(df, found).collect()}
    lines = {}
    for r in sorted(repair.repaired(df, found).collect(), key=lambda r: (r.conv_id, r.place)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    got = {r.conv_id: r for r in found.collect()}
    assert set(got) == set(conversations)
    for c, turns in conversations.items():
        faults, cost, letters, want = cheapest(tuple(turns))
        assert (got[c].cost, got[c].audit) == (cost, letters)
        assert (got[c].blank, got[c].duplicate, got[c].truncated) == tuple(map(faults.count, "bdt"))
        assert got[c].gaps == len(turns) - 1
        assert lines.get(c, []) == list(want)
        assert digests[c] == hashlib.sha256("\n".join(want).encode()).hexdigest()


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 5, "assistant", "Hello."), (1, 5, "assistant", "Hello."), (2, None, None, None), (None, 1, "user", "Alone.")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repairs(df).collect()}
    assert got[1] == (0, 1, 1, 0, 2, 4, "DKKD")
    assert got[2] == (0, 1, 0, 0, 0, 2, "D")
    assert got[None] == (0, 0, 0, 0, 0, 2, "D")
    empty = repair.repairs(df.limit(0))
    assert empty.count() == 0 and repair.repaired_digests(df.limit(0), empty).count() == 0


def test_long_runs_are_advanced_by_powers():
    cost, letters = repair.cheapest_edits("u" * 100_000)
    assert (cost, letters) == (50_000, "KR" * 50_000)
    assert repair.cheapest_edits("") == (0, "")
