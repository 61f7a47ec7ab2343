"""Personal data and secrets in text: exact patterns, and a semi-Markov model for what they miss.

Patterns find e-mail and internet addresses, card and phone numbers.  Around
digits and at signs a semi-Markov conditional random field scores whole
candidate spans (their digits, separators, grouping and surroundings together,
which no word-by-word tagger sees) and dynamic programming picks the best set
of spans and kinds at once.  Spans are at most ``LONGEST`` tokens and
``WIDEST`` characters, and the program keeps only what later spans can still
change, so time is linear in the text and memory beside it grows with the finds.

The model is fitted on a bounded sample of passages.  The labels are what the
patterns find there, the same finds misread or written another way (a wrong
digit, other separators, ``(at)``), and made-up account numbers and access keys
beside numbers that are neither.  So it adds these to the patterns' finds.
"""

from __future__ import annotations

import heapq
import random
import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.session import ship_package

KINDS = ("email", "ip", "card", "phone")
# Kinds that only the model finds come after those of the patterns.
ALL_KINDS = (*KINDS, "account", "key")
LONGEST, WIDEST, CONTEXT = 16, 120, 24
SAMPLE_DOCS, SAMPLE_PASSAGES, MADE_PASSAGES = 20_000, 500, 240

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]++(?:\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Neighbouring words that hold a digit or an at sign.
_WORD = r"(?=\S*?(?:[0-9@]|[(\[]at[)\]]))\S++"
_PASSAGE = re.compile(rf"(?<!\S){_WORD}(?:[\x20\t]{{1,3}}{_WORD})*+")
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
_DIGITS = re.compile(r"[0-9]+")
_AT = re.compile(r"@|[(\[]at[)\]]")
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_MIXED = re.compile(r"[0-9][A-Za-z]|[A-Za-z][0-9]")
_SECRET_NAME = re.compile(r"(?i)(?:token|key|secret|passw|auth|bearer|credential)")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all pattern finds, in order of start and kind."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            found.append((start, last, 0))
    for m in _IP.finditer(text):
        if "." in m[0] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdecimal, m[0])) <= 15:
            found.append((*m.span(), 3))
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def span_features(text: str, start: int, end: int) -> list[float]:
    """What the model sees of one candidate, as a whole, and of the text around it."""
    span, before, after = text[start:end], text[start - 1:start] if start else "", text[end:end + 1]
    groups = _DIGITS.findall(span)
    digits = sum(map(len, groups))
    letters = any(c.isalpha() for c in span)
    name, *domain = _AT.split(span)
    account = bool(_ACCOUNT.fullmatch(span))
    switches = len(_MIXED.findall(span)) if letters else 0
    code = span.isalnum() and len(span) >= 16 and switches >= 3
    named = bool(code and _SECRET_NAME.search(text, max(0, start - CONTEXT), start))
    return [
        1.0, digits < 7, 7 <= digits < 9, 9 <= digits < 12, 12 <= digits < 16, digits == 16, 16 < digits < 20, digits >= 20,
        bool(domain), bool(name and len(domain) == 1 and "." in domain[0].strip(".")), len(domain) > 1,
        span[0] == "+", "(" in span, " " in span, letters,
        span.count(".") == 3 and len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups) and not letters,
        len(groups) == 1, len(groups) > 1 and all(len(g) == 4 for g in groups),
        before.isalnum() or before in ("+", ".", "-", "_"), after.isalnum(), len(span) > 30,
        span.startswith("00"), account, account and after != "" and after.isalnum(), code, named,
        code and before in ('"', "'", "=", ":")]


N_FEATURES = len(span_features("0", 0, 1))


def candidates(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Bounds of every span that may be personal data between ``start`` and ``end``, in order of start."""
    tokens: list[tuple[int, int]] = []

    def from_first() -> Iterator[tuple[int, int]]:
        a = tokens[0][0]
        if not (text[a] in "+(" or text[a].isascii() and text[a].isalnum()):
            return
        for c, b in tokens:
            if b - a > WIDEST:
                return
            if b - a >= 6 and text[c].isascii() and text[c].isalnum() and (_DIGITS.search(text, a, b) or _AT.search(text, a, b)):
                yield a, b

    for m in _TOKEN.finditer(text, start, end):
        tokens.append(m.span())
        if len(tokens) == LONGEST:
            yield from from_first()
            del tokens[0]
    while tokens:
        yield from from_first()
        del tokens[0]


def best_spans(text: str, start: int, end: int, weights: np.ndarray) -> list[tuple[int, int, str]]:
    """The highest-scoring set of spans that do not overlap, with their kinds.

    A set is a chain of its spans, last one first.  ``open_sets`` holds those
    whose last span reaches beyond the present start, ``score`` and ``chain``
    are the best of the others.
    """
    score, chain, open_sets, order = 0.0, None, [], 0
    for block in batched(candidates(text, start, end), 2048):
        scores = np.array([span_features(text, a, b) for a, b in block], float) @ weights
        for (a, b), kind, top in zip(block, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()):
            while open_sets and open_sets[0][0] <= a:
                _, _, reached, ended = heapq.heappop(open_sets)
                if reached > score:
                    score, chain = reached, ended
            if top > 0:
                order += 1
                heapq.heappush(open_sets, (b, order, score + top, (a, b, ALL_KINDS[kind], chain)))
    for _, _, reached, ended in sorted(open_sets):
        if reached > score:
            score, chain = reached, ended
    out = []
    while chain:
        out.append(chain[:3])
        chain = chain[3]
    return out[::-1]


def _expected(spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of every span and kind under the model, by the forward-backward recursions."""
    total = np.logaddexp.reduce(scores, axis=1).tolist()
    place = {p: k for k, p in enumerate(sorted({p for s in spans for p in s}))}
    ahead, behind = [0.0] * len(place), [0.0] * len(place)
    links = [(place[a], place[b], t) for (a, b), t in zip(spans, total)]
    ending, starting = [[] for _ in place], [[] for _ in place]
    for i, j, t in links:
        ending[j].append((i, t))
        starting[i].append((j, t))
    for k in range(1, len(place)):
        ahead[k] = np.logaddexp.reduce([ahead[k - 1], *[ahead[i] + t for i, t in ending[k]]])
    for k in range(len(place) - 2, -1, -1):
        behind[k] = np.logaddexp.reduce([behind[k + 1], *[behind[j] + t for j, t in starting[k]]])
    around = np.array([ahead[i] + behind[j] - ahead[-1] for i, j, _ in links])
    return np.exp(scores + around[:, None])


Marked = tuple[str, list[tuple[int, int, str]]]


def rewritten(text: str, marks: list[tuple[int, int, str]], rng: random.Random) -> Marked:
    """``text`` with its marked spans misread or written another way, and where they are then."""
    out, found, last = "", [], 0
    for a, b, kind in marks:
        span = text[a:b]
        if kind == "card":
            digits = re.sub("[ -]", "", span)
            wrong = rng.randrange(len(digits))
            digits = digits[:wrong] + str((int(digits[wrong]) + rng.randint(1, 9)) % 10) + digits[wrong + 1:]
            span = rng.choice(["", "", " ", "-", "."]).join(re.findall(".{1,4}", digits))
        elif kind == "phone":
            span = rng.choice(["+", "00"]) + rng.choice([" ", "-", ".", "/"]).join(_DIGITS.findall(span))
        elif kind == "email":
            span = span.replace("@", rng.choice(["(at)", "[at]"]))
        out += text[last:a]
        found.append((len(out), len(out) + len(span), kind))
        out, last = out + span, b
    return out + text[last:], found


def made_passage(rng: random.Random) -> Marked:
    """An invented access key, account number, address or number, or a number that is none of these."""
    def some(letters: str, n: int) -> str:
        return "".join(rng.choices(letters, k=n))
    digits, low = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    code = some(rng.choice([digits + "abcdef", digits + low + low.upper()]), rng.choice([20, 24, 32, 40, 64]))
    what = rng.choice(["key", "key", "account", "account", "card", "phone", "email", "ip", None, None, None, None])
    if what == "key":
        name = rng.choice(["token", "api_key", "secret", "password", "auth", "SECRET_KEY"])
        before, span = name + rng.choice([" = ", "=", ": ", " "]) + rng.choice(['"', "'", ""]), code
    elif what == "account":
        span = some("ABDEFGILNPST", 2) + some(digits, rng.choice([16, 18, 20, 22, 24]))
        before, span = rng.choice(["IBAN ", "to ", ""]), rng.choice(["", " "]).join(re.findall(".{1,4}", span))
    elif what == "card":
        before, span = "", rng.choice(["", " ", "-"]).join(some(digits, 4) for _ in range(4))
    elif what == "phone":
        before, span = "", f"+{rng.randint(1, 99)} ({some(digits, 3)}) {some(digits, 3)}-{some(digits, 4)}"
    elif what == "email":
        before, span = "", f"{some(low, 6)}.{some(low, 5)}@{some(low, 7)}.com"
    elif what == "ip":
        before, span = "", ".".join(str(rng.randint(1, 255)) for _ in range(4))
    else:
        number = some(digits, rng.randint(6, 8))
        return rng.choice([f"commit {code}", f"sha {code}", f"order {number}", f"2024-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
                           f"{number}.{some(digits, 2)}", f"version {rng.randint(1, 20)}.{rng.randint(0, 20)}.{rng.randint(0, 99)}",
                           f"1{some(digits, 3)}-20{some(digits, 2)}", f"{some(low, 8)}{some(digits, 2)}.html"]), []
    return before + span + rng.choice(["", '"', ".", ","]), [(len(before), len(before) + len(span), what)]


def training_passages(texts: list[str], seed: int = 3) -> list[Marked]:
    """Passages with their spans: the patterns' finds in ``texts``, these rewritten, and invented ones.

    Left out are texts whose finds overlap, and those with a number like a card
    but for its check digit or with a named secret, as these may well be personal data.
    """
    rng = random.Random(seed)
    out = [made_passage(rng) for _ in range(MADE_PASSAGES)]
    for text in texts:
        marks = pattern_spans(text)
        numbers = [re.sub("[ -]", "", m[0]) for m in _CARD.finditer(text)]
        unsure = any(12 <= len(d) <= 19 and not luhn(d) for d in numbers) or _SECRET_NAME.search(text) or _ACCOUNT.search(text)
        if not unsure and all(one[1] <= two[0] for one, two in zip(marks, marks[1:])):
            out.append((text, marks))
            if marks:
                out.append(rewritten(text, marks, rng))
    return out


def fit_spans(texts: list[str], steps: int = 60, penalty: float = 0.002) -> np.ndarray:
    """Weights (features x kinds) that make the spans of :func:`training_passages` most likely."""
    cases = []
    for text, marks in training_passages(texts):
        spans = list(candidates(text, 0, len(text)))
        place = {span: k for k, span in enumerate(spans)}
        if not spans or any((a, b) not in place for a, b, _ in marks):
            continue
        gold = np.zeros((len(spans), len(ALL_KINDS)))
        for a, b, kind in marks:
            gold[place[a, b], ALL_KINDS.index(kind)] = 1
        cases.append((spans, np.array([span_features(text, a, b) for a, b in spans], float), gold))
    weights = np.zeros((N_FEATURES, len(ALL_KINDS)))
    weights[0] = -4.0
    start, moved = weights.copy(), np.full_like(weights, 1e-8)
    for _ in range(steps):
        slope = -penalty * (weights - start)
        for spans, features, gold in cases:
            slope += features.T @ (gold - _expected(spans, features @ weights)) / len(cases)
        moved += slope ** 2
        weights += 0.5 * slope / np.sqrt(moved)
    return weights


def _cut(batches):
    for batch in batches:
        found = [t[max(0, m.start() - CONTEXT):m.end()] for t in batch.column("text").to_pylist()
                 for m in _PASSAGE.finditer(t or "") if m.end() - m.start() <= WIDEST]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["passage"])


def fit_personal_data(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Fit the span model on at most ``SAMPLE_PASSAGES`` passages of about ``SAMPLE_DOCS`` rows of ``docs``.

    Rows are chosen by a hash of their text, so the model does not depend on
    how ``docs`` is partitioned.
    """
    ship_package(docs.sparkSession)
    text = docs[text_col]
    share = min(1.0, SAMPLE_DOCS / max(docs.count(), 1))
    found = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000).select(text.alias("text")) \
        .mapInArrow(_cut, "passage string") \
        .distinct().orderBy(F.xxhash64("passage"), "passage").limit(SAMPLE_PASSAGES).collect()
    return fit_spans([r["passage"] for r in found])


def all_spans(text: str, weights: np.ndarray) -> tuple[list, list]:
    """The pattern finds, and these with what the model adds beside them."""
    base, added = pattern_spans(text), []
    k, covered = 0, 0
    for m in _PASSAGE.finditer(text):
        for a, b, kind in best_spans(text, *m.span(), weights):
            while k < len(base) and base[k][0] < b:
                covered = max(covered, base[k][1])
                k += 1
            if covered <= a:
                added.append((a, b, kind))
    return base, sorted(base + added, key=lambda s: (s[0], ALL_KINDS.index(s[2])))


SPANS = "array<struct<start:long,end:long,kind:string>>"


def _span_column(found: list[tuple[int, int, str]]) -> pa.Array:
    """One row's spans as a list column of length one."""
    parts = [pa.array((s[k] for s in found), t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
    return pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()),
                                    pa.StructArray.from_arrays(parts, ["start", "end", "kind"]))


def find_personal_data(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` (pattern finds) and ``spans`` (all) of every row of ``docs``.

    Positions are in code points, the end exclusive.  Null counts as empty and
    has no spans.  Repeated rows and rows without an id are each returned.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            base, spans = [], []
            for text in batch.column("text"):
                one, both = all_spans(text.as_py() or "", weights)
                base.append(_span_column(one))
                spans.append(_span_column(both))
            if base:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.concat_arrays(base), pa.concat_arrays(spans)],
                                                 ["doc_id", "base", "spans"])
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")) \
        .mapInArrow(run, f"doc_id long, base {SPANS}, spans {SPANS}")
