from __future__ import annotations

import os

import numpy as np
import pytest


def _text(rng, words):
    return " ".join("".join(rng.choice(list("abcdeé"), rng.integers(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Invented texts: random words, exact and near copies, a shared passage, odd and empty rows."""
    rng = np.random.default_rng(4)
    base = [_text(rng, int(n)) for n in rng.integers(60, 300, 30)]
    near = [t.replace(t.split()[30], "changed", 1) for t in base[:6]]
    passage = _text(rng, 120)
    shared = [f"{_text(rng, 40)} {passage} {_text(rng, 40)}" for _ in range(4)]
    odd = [None, "", " \n\t ", "one", "x y z", "a<|endoftext|>b ▁ 日本🙂\n\n c", "again " * 200, "é" * 500, "é" * 501]
    return list(enumerate([*base, *base[:5], *near, *shared, *odd]))


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s") for i, t in texts], "doc_id long, text string, lang string, source string").repartition(3)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
