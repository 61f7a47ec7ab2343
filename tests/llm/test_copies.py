"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from agencyledger.llm import exact_duplicates as exact
from agencyledger.llm import near_duplicates as near
from agencyledger.llm.components import components


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", "", text or "")


def test_exact_groups_and_survivors(odd_docs):
    rows = odd_docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[plain(r.text)].append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
    want = Counter()
    for text, members in groups.items():
        for place, (_, missing, doc_id) in enumerate(sorted(members)):
            best = min(members)
            want[(None if missing else doc_id, None if best[1] else best[2], len(members), place == 0,
                  hashlib.sha256(text.encode()).hexdigest())] += 1
    # Small blocks, so that names are paired over many levels.
    for size in (500, exact.BLOCK_CHARS):
        found = exact.exact_duplicates(odd_docs, size).drop("key").collect()
        assert Counter(map(tuple, found)) == want


def test_colliding_digests_are_noticed(odd_docs):
    def weak(block, salt):
        return F.when(F.lit(salt) == 0, F.lit("same")).otherwise(F.md5(block)).cast("binary")
    named = exact.identities(odd_docs, digest=weak)
    assert named.select("identity").distinct().count() == len({plain(r.text) for r in odd_docs.collect()})


def test_survivors_keep_all_columns(odd_docs, no_docs):
    for drop in (exact.drop_exact_duplicates, near.drop_near_duplicates):
        kept = drop(odd_docs)
        assert kept.schema == odd_docs.schema
        ids = Counter(r.doc_id for r in kept.collect())
        assert ids[3] <= 1 and ids[1] + ids[2] == 1
        assert drop(no_docs).count() == 0
    assert exact.drop_exact_duplicates(odd_docs).count() == len({plain(r.text) for r in odd_docs.collect()})


def test_every_close_pair_shares_a_table():
    rng = random.Random(1)
    masks = near.covering_masks(2)
    assert len(masks) == 7
    for _ in range(2000):
        changed = sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2])))
        assert any(changed & m == 0 for m in masks)


def test_links_join_what_brute_force_joins(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(120)}
    parent = {p: p for p in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= 2:
                parent[find(a)] = find(b)
    want = Counter(Counter(find(p) for p in prints).values())
    table = spark.createDataFrame([(near.signed(p),) for p in prints], "fp long")
    for bucket in (4, 1000):
        roots = {r.node: r.root for r in components(near.near_links(table, 2, bucket)).collect()}
        assert Counter(Counter(roots.get(near.signed(p), near.signed(p)) for p in prints).values()) == want


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near.near_duplicates(odd_docs)
    assert found.count() == odd_docs.count() and near.near_duplicates(no_docs).count() == 0
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1].fingerprint == rows[2].fingerprint and rows[2].component_id == 1
    assert rows[4].fingerprint == 0 and rows[5].component_id == 4


def test_one_document_of_each_component_stays(spark):
    # Made-up texts: two that share an id, and near copies without ids.
    rng = random.Random(3)
    long = [f"w{rng.randrange(10**6)}" for _ in range(6000)]
    rows = [(1, "the river rose in the night"), (1, "prices of bread fell again last year"),
            *[(None, " ".join([*long[:k], "other", *long[k + 1:]])) for k in range(0, 6000, 400)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    copies = near.near_duplicates(docs).where("doc_id IS NULL").collect()
    assert len({r.fingerprint for r in copies}) > 1 and len({r.root for r in copies}) == 1
    assert Counter(r.doc_id for r in near.drop_near_duplicates(docs).collect()) == {1: 2, None: 1}


def test_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components(links).collect()} == {0}
