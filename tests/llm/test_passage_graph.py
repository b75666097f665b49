"""Removal of passages that earlier documents have, against a search through all runs of words."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from tendertrace.llm import passage_graph

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def remaining(texts, least):
    """The words left of each document, by looking every run of words up in all earlier ones."""
    first, left = {}, {}
    for i, text in sorted(texts, key=lambda t: t[0]):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - least + 1):
            if first.setdefault(tuple(words[k : k + least]), i) != i:
                gone.update(range(k, k + least))
        left[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return left


def found(docs, **options):
    paths = passage_graph.repeated_paths(docs, **options)
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passage_graph.without_paths(docs, paths).collect()}


def test_words_are_removed_as_by_a_plain_search(docs, texts):
    assert found(docs) == remaining(texts, 13)


def test_many_junctions(spark):
    # Few different words: paths meet and part everywhere, and texts run through the same words repeatedly.
    rng = np.random.default_rng(8)
    blocks = [" ".join(rng.choice(list("abcdefg"), 9)) for _ in range(12)]
    texts = [(int(i), " ".join(rng.choice(blocks, rng.integers(1, 12)))) for i in rng.permutation(80)]
    texts += [(100, "x " * 40), (101, "x " * 15), (102, "y " * 12 + "x " * 13), (103, "x " * 12)]
    df = spark.createDataFrame(texts, "doc_id int, text string").repartition(4)
    for least in (7, 13, 20):
        assert found(df, least=least) == remaining(texts, least)


def test_odd_documents(spark):
    shared = " ".join(f"w{i}" for i in range(30))
    rows = [(None, shared, "a"), (5, shared, "b"), (7, f"more {shared}", "c"), (7, f"{shared} end", "d"), (8, None, "e"), (9, "\u00a0é\x00 z", "f")]
    df = spark.createDataFrame(rows, "doc_id int, text string, _doc string")
    out = passage_graph.without_paths(df, passage_graph.repeated_paths(df))
    assert {r["_doc"]: r.kept for r in out.collect()} == {"a": shared, "b": shared, "c": "more", "d": "end", "e": "", "f": "\u00a0é\x00 z"}
    assert out.columns == ["doc_id", "text", "_doc", "kept", "n_words", "n_removed"]
    assert passage_graph.repeated_paths(df.where(F.lit(False))).count() == 0
