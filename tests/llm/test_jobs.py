"""Jobs over a folder of tables, compared with plain Python over the same files."""

from __future__ import annotations

import hashlib
import math

import duckdb
import numpy as np

from agencyledger.llm import jobs


def rows_of(folder, table, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()


def embeddings(folder):
    kept = [(i, v) for i, v in rows_of(folder, "embeddings", "vec_id, embedding")
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    return [i for i, _ in kept], np.array([v for _, v in kept])


def test_whitened_embeddings(spark, odd):
    ids, vectors = embeddings(odd)
    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    found = jobs.run_whiten_embeddings(spark, odd).collect()
    assert len(found) == 8 * n
    want = dict(zip(ids, ((n * x - sums) ** 2).sum(axis=1).tolist()))
    assert all(r["deviation"] == r["exact_deviation"] == want[r["vec_id"]] and r["n"] == n for r in found)
    columns = np.array([[r["whitened"] for r in sorted(found, key=lambda r: r["vec_id"]) if r["component"] == c]
                        for c in range(1, 9)])
    error = np.abs(columns @ columns.T / n - np.eye(8)).max()
    assert error < 1e-9 and all(r["identity_error"] < 1e-9 for r in found)


def test_top_matches(spark, odd):
    ids, vectors = embeddings(odd)
    x = np.floor(256 * vectors).astype(np.int64)
    want = set()
    for q in np.flatnonzero(np.array(ids) % 50 == 0):
        scored = sorted((-int(x[q] @ x[c]), ids[c]) for c in range(len(ids)) if c != q)[:5]
        want |= {(ids[q], rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    assert {tuple(r) for r in jobs.run_top_matches(spark, odd).collect()} == want


def test_infilling_restores_every_text(spark, odd):
    texts = rows_of(odd, "documents", "doc_id, text")
    found = jobs.run_fill_in_middle(spark, odd).collect()
    assert sorted((str(r["doc_id"]), r["n"], r["restored_sha256"]) for r in found) == sorted(
        (str(i), len(t or ""), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts)
    for r in found:
        assert (r["form"] == "plain") == (r["prefix_chars"] is None) == (r["output_sha256"] == r["restored_sha256"])
