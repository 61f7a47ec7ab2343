"""Fill-in-the-middle examples against plain string slicing, and back to the text."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from agencyledger.llm import infilling
from agencyledger.llm.infilling import CLASSES, WaveletMatrix, fill_in_middle, restore_text


def test_ranks_count_each_class():
    classes = np.random.default_rng(2).choice(CLASSES, 700).astype(np.uint8)
    matrix = WaveletMatrix(classes)
    at = np.array([0, 1, 63, 64, 65, 128, 640, 699, 700])
    for which in CLASSES:
        assert matrix.rank(which, at).tolist() == [int((classes[:k] == which).sum()) for k in at]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd characters, blanks, marks, an empty, a null and a very long one."""
    rng = random.Random(8)
    found = ["".join(rng.choices("ab \n\tñ漢🙂é", k=rng.randrange(1, 60))) for _ in range(300)]
    return found + ["", None, "with <S> inside", "x", " ", "\n\n", "<P", "🙂" * 200_000, "<P>"] + ["same text"] * 5


def expected(doc_id, text):
    """Form, cuts and example by slicing code points."""
    text = text or ""
    draw = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in infilling.MARKS) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted([h[0] % (len(text) + 1), h[1] % (len(text) + 1)])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_characters(spark, texts):
    rows = [(None if k % 50 == 7 else k, t, "x", 3) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, h1 int").repartition(3)
    found = fill_in_middle(docs).withColumn("restored", restore_text(F.col("output"), F.col("form"))).collect()
    got = sorted((str(r["doc_id"]), r["n_units"], r["form"], str(r["prefix_units"]), str(r["middle_units"]),
                  r["output"], r["restored"]) for r in found)
    want = []
    for doc_id, text, *_ in rows:
        form, prefix, middle, output = expected(doc_id, text)
        want.append((str(doc_id), len(text or ""), form, str(prefix), str(middle), output, text or ""))
    assert got == sorted(want)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit,start", [("word", r"(?<![^ \t\n])[^ \t\n]"), ("line", r"(?s)(?:^|(?<=\n)).")])
def test_larger_units_are_not_cut(spark, texts, unit, start, monkeypatch):
    monkeypatch.setattr(infilling, "BLOCK_BYTES", 500)
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts[:300])], "doc_id long, text string")
    for row in fill_in_middle(docs, unit=unit).where("form = 'psm'").collect():
        text = texts[row["doc_id"]]
        starts = [m.start() for m in re.finditer(start, text)]
        assert row["n_units"] == len(starts)
        prefix, suffix, middle = re.fullmatch("(?s)<P>(.*)<S>(.*)<M>(.*)", row["output"]).groups()
        bounds = [*starts, len(text)]
        assert len(prefix) == bounds[row["prefix_units"]]
        assert len(prefix + middle) == bounds[row["prefix_units"] + row["middle_units"]]
        assert prefix + middle + suffix == text


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
