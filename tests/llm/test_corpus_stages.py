"""The stages that prepare a corpus, one after the other and on odd tables. All texts are invented."""

from __future__ import annotations

import numpy as np
import pytest

from tendertrace.llm import jobs, repeated_text


def _removed(spark, texts, least=400):
    docs = repeated_text.numbered(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "row")
    out = repeated_text.without_spans(docs, repeated_text.repeated_spans(docs, "row", least=least), "row")
    return sorted((r.doc_id, r.text, r.n_removed) for r in out.collect())


def _letters(rng, n):
    return "".join(rng.choice(list("abcdefgh "), n))


def test_passages_on_both_sides_of_the_limit(spark):
    rng = np.random.default_rng(1)
    texts, want = [], []
    for i, n in enumerate([399, 400, 401, 500]):
        passage = _letters(rng, n)
        for k in range(3):
            # Marks keep a passage from going on alike by chance.
            texts.append((10 * i + k, f"{_letters(rng, 50)}{k}{passage}{k}{_letters(rng, 50 * k)}"))
            want.append((*texts[-1], n if n >= 400 else 0))
    assert _removed(spark, texts) == sorted(want)


def test_the_end_of_a_text_equals_no_character(spark):
    rng = np.random.default_rng(2)
    texts = []
    for i in range(20):
        shared = _letters(rng, 399)
        texts += [(2 * i, f"{i}x{shared}"), (2 * i + 1, f"{i}y{shared}\x00\x00{_letters(rng, 30)}")]
        texts += [(100 + 2 * i, f"{shared[::-1]}x"), (101 + 2 * i, f"{_letters(rng, 30)}\x00\x00{shared[::-1]}y")]
    assert [n for *_, n in _removed(spark, texts)] == [0] * 80


def test_rows_that_share_an_id(spark):
    rng = np.random.default_rng(3)
    passage, long = _letters(rng, 450), _letters(rng, 3000)
    texts = [(1, f"a{passage}a"), (1, f"{long}b{passage}b"), (2, long[:200])]
    assert _removed(spark, texts) == sorted([(*texts[0], 450), (*texts[1], 450), (*texts[2], 0)])


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, junk, copies and a shared passage, with labels and columns whose names the stages use too."""
    rng = np.random.default_rng(4)
    known = ["".join(rng.choice(list("aeioulnrst"), rng.integers(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(known, n)) + "."
    shared = prose(60)
    texts = [prose(int(n)) for n in rng.integers(70, 200, 240)]
    texts[:20] = [f"{t} {shared} {prose(20)}" for t in texts[:20]]
    texts += texts[100:130] + [f"$$ ## {i} ** buy || <<now>> " * 30 for i in range(60)] + ["", None, "short"]
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "xx", "web", len(t or ""), "mine", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, _doc long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 270), 0) for i in range(330)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, shared


def test_stages_keep_clean_documents_and_their_columns(spark, corpus):
    root, shared = corpus
    docs = jobs.table(spark, root, "documents")
    columns = docs.columns
    judged = jobs.keep_by_score(spark, jobs.keep_by_rules(spark, docs, root), root)
    assert {r.doc_id for r in judged.collect()} == set(range(270))
    single = jobs.keep_one_of_each_group(spark, judged, root)
    assert {r.doc_id for r in single.collect()} == set(range(240))
    rest = jobs.without_repeated_passages(spark, single, root)
    assert rest.columns == columns
    rows = rest.collect()
    assert len(rows) == 240 and all(shared not in r.text and r.n_chars == len(r.text) and (r.kept, r["_doc"]) == ("mine", r.doc_id) for r in rows)
    packed = jobs.pack_kept(spark, rest, root).collect()
    assert {r.doc_id for r in packed} == set(range(240)) and max(r.offset + r.length for r in packed) <= 4096


def test_stages_take_empty_tables(spark, corpus, tmp_path):
    root = corpus[0]
    for name in ("documents", "labels"):
        jobs.table(spark, root, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = jobs.table(spark, str(tmp_path), "documents")
    assert jobs.quality_scores(spark, str(tmp_path)).count() == 0
    for stage in (jobs.keep_by_rules, jobs.keep_by_score, jobs.keep_one_of_each_group, jobs.without_repeated_passages, jobs.pack_kept):
        assert stage(spark, docs, str(tmp_path)).count() == 0
