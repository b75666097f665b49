"""URL filter, web archives and nearest neighbours on small built rows."""

from __future__ import annotations

import gzip
import hashlib
import io
import zipfile

import numpy as np
from pyspark.sql import functions as F

from tendertrace.llm import nearest, url_filter, web_archives

RULES = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "a.org/x/")]


def test_rules_and_reputation(spark):
    urls = ["http://A.org/x/1?q#f", "https://b.a.org/x/", "http://a.org/y", "http://a.org", "http://ba.org/x/", None, "no host", "x://h?p"]
    pages = [(i, u, None) for i, u in enumerate(urls)]
    pages += [(100 + i, f"http://bad.net/{i}", True if i < 40 else None) for i in range(50)] + [(200 + i, f"http://good.net/{i}", False) for i in range(50)]
    df = spark.createDataFrame(pages, "id int, url string, bad boolean")
    out = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(df, RULES, bad="bad").collect()}
    assert out[0] == ("a.org", "/x/1", "a.org/x/", "block") and out[1][2:] == ("a.org/x/", "block")
    assert out[2][2:] == ("org/", "allow") and out[3] == ("a.org", "", None, "allow") and out[4][2] == "org/"
    assert out[5][:2] == out[6][:2] == ("", "") and out[7][:2] == ("h", "")
    assert {out[100 + i][3] for i in range(50)} == {"block"} and {out[200 + i][3] for i in range(50)} == {"allow"}
    assert url_filter.judged(df.limit(0), RULES).count() == 0


def test_domains_under_a_public_suffix_have_their_own_reputation(spark):
    rows = [(f"{i % 5}.{name}.co.uk", name == "bad") for name in ("bad", "good") for i in range(100)]
    rows += [(f"new.{name}.co.uk", None) for name in ("bad", "good")] + [("co.uk", None), ("a.b.pb.gov.br", None)]
    df = spark.createDataFrame(rows, "host string, bad boolean")
    mean = {r["host"]: r["mean"] for r in url_filter.reputation(df, "host", "bad").collect()}
    assert len(mean) == 14 and mean["new.bad.co.uk"] > 0.7 and mean["new.good.co.uk"] < 0.3
    domain, suffix = url_filter.registered(F.col("host"), ["gov.br", "pb.gov.br"])
    assert df.where("host like '%.br'").select(domain, suffix).first()[:] == ("b.pb.gov.br", "pb.gov.br")


def test_archives_restore_pages(spark, tmp_path):
    big = "é" * 700
    pages = [(1, "http://x/1", big), (5, "http://x/5", big), (3, None, big), (4, "http://x/4", "short"), (6, "http://x/ü 6", "short"), (7, "u", None)]
    df = web_archives.with_revisits(spark.createDataFrame(pages, "id long, url string, html string"), "id", "html")
    manifest = web_archives.write_archives(df, str(tmp_path / "out"), "id", "url", "html", most_bytes=300).cache()
    assert manifest.agg(F.sum("records")).first()[0] == 6
    out = {int(r.record_id): r for r in web_archives.read_archives(manifest).collect()}
    for i, _, html in pages:
        body = (html or "").encode()
        assert (out[i].payload_bytes, out[i].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (out[i].record_type, out[i].refers_to) == (("revisit", "5") if i in (1, 3) else ("response", None))
        assert out[i].payload is None if i in (1, 3) else bytes(out[i].payload) == body


def test_directory_reads_wide_and_many_members():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        for i in range(66_000):  # more members than the short end record can count
            z.writestr(f"{i}", b"")
        with z.open("data", "w", force_zip64=True) as f:
            f.write(gzip.compress(b"hello"))
    members = web_archives.directory(file, file.getbuffer().nbytes)
    assert len(members) == 66_001
    file.seek(web_archives.stored_at(file, members["data"]))
    assert gzip.decompress(file.read(members["data"].size)) == b"hello"


def test_nearest_match_brute_force_and_skip_odd_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((600, 8)).astype(np.float32)
    x[300:360] = x[300]  # one vector many times over
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] + [1.0] * 7), (1060, [None] + [1.0] * 7), (1080, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.search(df, F.col("vec_id") % 20 == 0, top=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    scores = x.astype(float) @ x.T.astype(float)
    hits = 0
    for q in range(0, 600, 20):
        order = [i for i in np.lexsort((np.arange(600), -scores[q].round(9))) if i != q][:10]
        assert sorted(found[q]) == list(range(1, 11))
        hits += len(set(order) & set(found[q].values()))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 300
    assert nearest.search(df.limit(0), F.lit(True)).count() == 0


def test_the_walk_visits_cells_by_their_sum():
    rng = np.random.default_rng(5)
    a, b = rng.random(6), rng.random(7)
    cells = nearest.walk(a, b, np.ones(42, int), 42)
    sums = [a[c // 7] + b[c % 7] for c in cells]
    assert sorted(cells) == list(range(42)) and sums == sorted(sums, reverse=True)


def test_the_lowest_score_tells_which_cells_a_query_visits():
    rng = np.random.default_rng(6)
    books, counts = [rng.standard_normal((9, 4)).astype(np.float32) for _ in range(2)], rng.integers(0, 5, 81)
    for v in rng.standard_normal((20, 8)):
        blocks, least = nearest.reach(v, books, counts, 60, np.arange(81) // 10, np.ones(81, int))
        first, second = nearest.half_scores(v, books)
        cells = nearest.walk(first, second, counts, 60)
        told = np.flatnonzero((first[:, None] + second >= least).ravel() & (counts > 0))
        assert sorted(cells) == told.tolist() and blocks.tolist() == sorted({c // 10 for c in cells})
