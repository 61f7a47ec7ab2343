"""Toxicity by weak supervision.

Many simple voters look for one thing each: a word of an insult lexicon, or a
word or word beginning that is far more frequent in texts marked toxic.  A
generative label model estimates how often each voter fires on either side
and how much voters repeat one another, and turns their votes and the marks,
which may be wrong, into posterior labels.  A linear classifier trained on
those labels scores every text.

The voters, the label model and the classifier are fitted on a bounded sample
of marked documents; every document's whole text is scored.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.session import ship_package

# Common insults in English, German, French and Spanish.
LEXICON = ("arschloch", "asshole", "bastard", "bitch", "clown", "connard", "cretin", "crétin", "disgusting", "dumb",
           "estúpido", "fool", "idiot", "idiota", "idiote", "imbécil", "imbécile", "loser", "moron", "pathetic",
           "pendejo", "salaud", "scum", "shit", "stupid", "stupide", "trash", "trottel", "vermin", "worthless")

TRAINING_ROWS = 12_000
VOTERS = 400
MIN_SUPPORT = 4
MARK_ERROR = 0.05
_LETTERS = re.compile(r"[^\W\d_]+")


def signs(text: str) -> set[str]:
    """What voters can look for: the distinct words, and beginnings written ``abcd-``."""
    words = set(_LETTERS.findall(text.lower()))
    return words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:6] + "-" for w in words if len(w) > 6}


def _count_signs(batches):
    """Texts with each sign, all and marked, summed per batch."""
    for batch in batches:
        every, marked = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found = signs(text)
            every.update(found)
            if toxic:
                marked.update(found)
        names = list(every)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([every[s] for s in names], pa.int64()),
                                          pa.array([marked[s] for s in names], pa.int64())], ["sign", "n", "marked"])


def find_voters(sample: DataFrame, limit: int = VOTERS) -> list[str]:
    """The lexicon and the ``limit`` signs that speak most for a mark."""
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return sorted(LEXICON)
    counts = sample.mapInArrow(_count_signs, "sign string, n long, marked long") \
        .groupBy("sign").agg(F.sum("n").alias("n"), F.sum("marked").alias("marked"))
    odds = F.log(((F.col("marked") + 0.5) / (toxic + 1)) / ((F.col("n") - F.col("marked") + 0.5) / (total - toxic + 1)))
    best = counts.where(F.col("marked") >= MIN_SUPPORT).withColumn("odds", odds).where("odds > 1.5") \
        .orderBy(F.desc(F.col("odds") * F.sqrt("marked")), "sign").limit(limit).collect()
    return sorted(set(LEXICON) | {r["sign"] for r in best})


def posterior_labels(votes: np.ndarray, marks: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, from its votes (0 or 1) and its mark.

    Expectation maximisation over the rates at which voters fire on toxic and
    other texts.  A voter's evidence is divided by how strongly it moves with
    the others among texts of one side, so ten spellings of one sign count
    about once.
    """
    label = np.where(marks > 0, 1 - MARK_ERROR, MARK_ERROR)
    for _ in range(rounds):
        sides = []
        for weight in (label, 1 - label):
            rate = (weight @ votes + 0.1) / (weight.sum() + 1)
            apart = (votes - rate) * np.sqrt(weight / max(weight.sum(), 1e-9))[:, None]
            spread = np.sqrt((apart ** 2).sum(axis=0)) + 1e-9
            together = np.clip((apart.T @ apart) / np.outer(spread, spread), 0, 1)
            sides.append((np.clip(rate, 1e-4, 1 - 1e-4), (together ** 2).sum(axis=0)))
        (hit, same), (other_hit, other_same) = sides
        share = 1 / np.maximum(np.maximum(same, other_same), 1)
        fires, silent = np.log(hit / other_hit) * share, np.log((1 - hit) / (1 - other_hit)) * share
        prior = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        mark = np.where(marks > 0, 1, -1) * np.log((1 - MARK_ERROR) / MARK_ERROR)
        evidence = votes @ (fires - silent) + silent.sum() + mark + np.log(prior / (1 - prior))
        label = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return label


def fit_linear(votes: np.ndarray, label: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic regression on soft labels, by Newton steps."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    cost = np.full(x.shape[1], penalty)
    cost[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(cost)
        weights -= np.clip(np.linalg.solve(curve, x.T @ (p - label) + cost * weights), -5, 5)
    return weights


def _votes_of(voters: list[str]):
    place = {v: i for i, v in enumerate(voters)}
    def run(batches):
        for batch in batches:
            found = [[place[s] for s in signs(t) & place.keys()] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))],
                                             ["toxic", "votes"])
    return run


def fit_toxicity(docs: DataFrame, marks: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, float]:
    """Weight of each sign, and of ``""`` for every text.

    ``marks`` has ``doc_id`` and ``toxic`` (0 or 1).  At most ``rows`` of them,
    chosen by a hash of the id, are used.
    """
    ship_package(docs.sparkSession)
    chosen = marks.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The marks are bounded by ``rows``, so their broadcast is too.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("long").alias("toxic"))
    voters = find_voters(sample)
    seen = sample.mapInArrow(_votes_of(voters), "toxic long, votes array<int>").toArrow()
    votes = np.zeros((seen.num_rows, len(voters)))
    for row, fired in enumerate(seen.column("votes").to_pylist()):
        votes[row, fired] = 1
    toxic = seen.column("toxic").to_numpy()
    weights = fit_linear(votes, posterior_labels(votes, toxic)) if len(votes) else np.zeros(len(voters) + 1)
    return dict(zip([*voters, ""], weights.tolist()))


def score_toxicity(docs: DataFrame, weights: dict[str, float], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; null counts as empty."""
    ship_package(docs.sparkSession)
    base = weights[""]

    def run(batches):
        for batch in batches:
            sums = [base + sum(weights[s] for s in sorted(signs(t or "") & weights.keys()))
                    for t in batch.column("text").to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")) \
        .mapInArrow(run, "doc_id long, score double")
