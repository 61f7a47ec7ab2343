"""Whitening and exact search against plain arithmetic over small tables with odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from agencyledger.llm.nearest import top_matches
from agencyledger.llm.whitening import cross_products, fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, score string, vector int"


def table(spark, rows, parts=4):
    """``rows`` of (id, vector) with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(parts)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    found = [(i, [rng.gauss(0.3 * d, 0.1 + d / 10) for d in range(6)]) for i in range(300)]
    found += [(7000, None), (7001, [0.1, None, 0.2, 0.3, 0.1, 0.2]), (7002, [float("nan")] * 6),
              (7003, [float("inf")] + [0.0] * 5)]
    found += [(None, found[3][1]), (None, found[3][1]), (7004, found[5][1]), (7005, [0.5, 0.25]), (7006, [])]
    return found


def usable(rows):
    """Ids and vectors that take part, filled up with zeros."""
    kept = [(i, [float(np.float32(x)) for x in v] + [0.0] * (6 - len(v))) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    return [i for i, _ in kept], np.array([v for _, v in kept])


@pytest.mark.parametrize("spread", [3, 1000, 2 ** 45])
def test_cross_products_are_exact(spread):
    values = np.random.default_rng(1).integers(-spread, spread, (131, 5))
    sums, products = cross_products(values)
    exact = values.astype(object)
    assert sums.tolist() == exact.sum(axis=0).tolist()
    assert products.tolist() == np.triu(exact.T @ exact).tolist()


def test_whitened_vectors(spark, rows):
    ids, vectors = usable(rows)
    x = np.floor(1024 * vectors).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    covariance = (x - sums / n).T @ (x - sums / n) / n
    found = whiten(table(spark, rows), components=4).collect()
    assert len(found) == 4 * n
    deviation = dict(zip(ids, ((n * x - sums) ** 2).sum(axis=1).tolist()))
    assert all(int(r["deviation"]) == deviation[r["vec_id"]] and r["n"] == n for r in found)
    strongest = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    by_component = {c: [r for r in found if r["component"] == c] for c in (1, 2, 3, 4)}
    for c, part in by_component.items():
        assert part[0]["explained"] == pytest.approx(strongest[c - 1] / np.trace(covariance), rel=1e-9)
        assert part[0]["identity_error"] < 1e-9
    order = sorted(range(n), key=lambda k: (str(ids[k]), k))
    columns = np.array([[r["whitened"] for r in sorted(part, key=lambda r: str(r["vec_id"]))]
                        for part in by_component.values()])
    assert np.abs(columns @ columns.T / n - np.eye(4)).max() < 1e-9
    values, directions = np.linalg.eigh(covariance)
    want = ((x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))[order].T
    for got, expected in zip(columns, want):
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-6


def test_sums_do_not_depend_on_partitions(spark, rows):
    one, many = [fit_whitening(table(spark, rows, parts)) for parts in (1, 9)]
    assert one.sums == many.sums and (one.directions == many.directions).all()


def test_large_entries_and_many_vectors_stay_exact(spark):
    found = whiten(table(spark, [(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [5.0, 7.0])])).collect()
    x = [(2 ** 53, 0), (0, 1024), (5120, 7168)]
    sums = [sum(column) for column in zip(*x)]
    want = {k + 1: sum((3 * a - s) ** 2 for a, s in zip(row, sums)) for k, row in enumerate(x)}
    assert {r["vec_id"]: int(r["deviation"]) for r in found} == want


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0])], [(1, None)], [(1, [0.5]), (2, [0.5])], [(1, []), (2, [])]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whiten(table(spark, rows)).collect() == []


def brute_force(rows, step, k):
    """Matches of every query by scoring all pairs; equal queries are asked once."""
    ids, vectors = usable(rows)
    x = [[math.floor(256 * c) for c in v] for v in vectors.tolist()]
    out, asked = [], set()
    for q, query_id in enumerate(ids):
        if query_id is None or query_id % step or (query_id, tuple(vectors[q])) in asked:
            continue
        asked.add((query_id, tuple(vectors[q])))
        scored = [(-sum(a * b for a, b in zip(x[q], x[c])), ids[c] is None, ids[c] or 0) for c in range(len(ids)) if c != q]
        out += [(query_id, rank, None if null else i, -s) for rank, (s, null, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def matches(frame, step, k):
    return sorted([tuple(r) for r in top_matches(frame, F.col("vec_id") % step == 0, k).collect()], key=str)


def test_matches_are_those_of_all_pairs(spark, rows):
    ties = rows + [(8000 + i, [0.5] * 6) for i in range(12)] + [(9000, [0.9, 0.1] * 3)] * 8 + [(9050, [0.0] * 6)]
    assert matches(table(spark, ties), 10, 5) == brute_force(ties, 10, 5)


def test_blocks_and_groups_lose_no_match(spark, rows, monkeypatch):
    from agencyledger.llm import nearest
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 40)
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 7)
    assert matches(table(spark, rows), 5, 3) == brute_force(rows, 5, 3)


def test_few_rows_and_large_entries(spark):
    assert matches(table(spark, []), 5, 5) == []
    assert matches(table(spark, [(10, [1.0])]), 5, 5) == []
    far = [(10, [1e20, 1.0]), (11, [1e20, 2.0]), (12, [-1e20, 0.0])]
    found = matches(table(spark, far), 10, 5)
    assert found == [(10, 1, 11, 2 ** 63 - 1), (10, 2, 12, -2 ** 63)]
