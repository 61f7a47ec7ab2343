"""Mixing, quality rules, url rules and the trained models."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from agencyledger.llm import chat, jobs, mixing, personal_data, quality_rules, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 16)
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_copies(docs).collect()
    assert len(found) == 900 and {r.copies for r in found} <= {0, 1, 2}
    taken, target = Counter(), {}
    for r in found:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size + 1e-6
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in found)) < 1e-3
    assert sorted(found, key=str) == sorted(mixing.mix_copies(docs.repartition(5)).collect(), key=str)


def test_mix_of_repeated_rows_meets_targets(spark):
    """Two sources that are one row many times over, and one of single rows."""
    rows = [(None, "one two three four", "a")] * 3001 + [(7, "one two three four", "b")] * 3001 \
        + [(100 + k, "word " * (k % 9 + 1), "c") for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    by_row = mixing.copies_by_row(mixing.mix_copies(docs)).collect()
    assert Counter((r.doc_id, r.size) for r in by_row) == Counter((i, len(t.split())) for i, t, _ in rows)
    mixed = Counter()
    for r in mixing.mix_sources(docs).collect():
        mixed[r.source] += len(r.text.split())
    # Weights 3, 1 and 2 of one and a half times all words; no source is taken more than twice.
    sizes = {"a": 12004, "b": 12004, "c": sum(len(t.split()) for _, t, s in rows if s == "c")}
    budget = 1.5 * sum(sizes.values())
    want = {"a": 2 * sizes["a"], "c": 2 * sizes["c"]}
    want["b"] = budget - sum(want.values())
    for source, target in want.items():
        assert abs(mixed[source] - target) <= 9
        assert abs(sum(r.copies * r.size for r in by_row if r.source == source) - target) <= 9
        assert all(abs(r.target - target) < 1e-6 for r in by_row if r.source == source)


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.mix_sources(odd_docs)
    assert mixed.schema == odd_docs.schema
    counts = Counter(r.doc_id for r in mixed.collect())
    assert counts[4] == counts[5] == 1 and counts[3] in (0, 2, 4)
    assert mixing.mix_sources(no_docs).count() == 0


def test_quality_measures(odd_docs, no_docs):
    for r in quality_rules.judge_quality(odd_docs.withColumn("clean_text", F.lit(1)).drop("clean_text")).collect():
        assert r.kept is not None and not (r.kept and r.base_failed)
    w = F.split(F.lit("a b c d a b c x a b c y"), " ")
    assert odd_docs.limit(1).select(quality_rules.repeated_phrase_words(w)).first()[0] == 9
    assert quality_rules.clean_documents(odd_docs).schema == odd_docs.schema
    assert quality_rules.clean_documents(no_docs).count() == 0


def test_lines_that_fail_are_lost(spark):
    prose = " ".join(f"Sentence{k} says{k} something about{k} topic {k * 7}." for k in range(40))
    menu = " | ".join(f"entry{k}" for k in range(150))
    docs = spark.createDataFrame([(1, prose), (2, prose + "\n" + menu), (3, menu + "\nAll rights reserved.")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert found[1].kept and found[1].clean_text == prose == found[2].clean_text
    assert not found[2].kept and not found[3].kept
    short = docs.withColumn("text", F.replace("text", F.lit(" | ".join(f"entry{k}" for k in range(20, 150))), F.lit("")))
    assert {r.doc_id: r.text for r in quality_rules.clean_documents(short).collect()} == {1: prose, 2: prose}


def good_lines(spark, texts):
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    return [line for r in rows.select(quality_rules.good_lines(F.col("text")).alias("lines")).collect() for line in r.lines]


def test_articles_may_mention_what_sites_repeat(spark):
    # Made-up lines.
    prose = ["Bake the cookies for ten minutes, let them cool on a rack and serve them with milk.",
             "JavaScript was written in ten days and now runs in every browser.",
             "Many readers subscribe to two papers, and log in to neither of them after the first month.",
             "To play the old game, enable JavaScript in the browser's settings and load the page a second time."]
    notes = ["We use cookies to improve your visit.", "Please enable JavaScript to view this page.", "Subscribe now!",
             "All rights reserved.", "This work is licensed under the GNU General Public License, version 3.",
             "Log in to continue.", "Read our privacy policy and terms of use."]
    assert good_lines(spark, prose + notes) == prose


def test_prose_without_a_mark_at_the_end_of_the_line(spark):
    # Made-up texts.
    cut = "The river rose in the night. By morning the bridge was gone, and the mill with it. Nobody had"
    wrapped = ("When the river rose in the night the miller Hans\nPeter took his two sons and the old horse up to\n"
               "the church on the hill, where they stayed for a week.")
    hindi = "नदी रात में बढ़ गई और सुबह तक पुल बह गया था।"
    thai = "แม่น้ำเอ่อล้นในตอนกลางคืน และสะพานก็หายไปในตอนเช้า"
    chinese = "河水在夜里上涨到了桥面以上的地方并且淹没了磨坊和\n旁边的田地。"
    good = [cut, wrapped, hindi, thai, chinese]
    tags = "\n".join(["shoes boots sandals cheap discount sale women men kids outlet"] * 9)
    bad = ["Home", "Opening hours", "Dr. Smith", "หน้าแรก", tags]
    assert good_lines(spark, good + bad) == "\n".join(good).split("\n")
    assert good_lines(spark, [tags + "\nAll of them are here."]) == ["All of them are here."]


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/x", "http://example.net/de/1", "https://b.example.com/de/?q", "http://x.org/fr/#a",
            "http://notnet/", "mailto:x", None, "", "http://y.net", "http://casino-win.example.com/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect()}
    assert [found[k].rule for k in range(9)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/"] + [None] * 5
    assert (found[0].host, found[0].path, found[0].verdict) == ("a.example.net", "/en/x", "allow")
    assert (found[5].host, found[6].path) == ("", "") and all(r.verdict in ("allow", "block") for r in found.values())
    assert url_filter.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_unruled_gambling_hosts_are_blocked(spark, sf001):
    found = jobs.run_url_filter(spark, sf001).filter("rule IS NULL")
    wrong = found.filter((F.col("verdict") == "block") != (url_filter.suspect_host(F.col("host")) == 1))
    assert wrong.count() <= 0.05 * found.count()


def test_urls_of_unseen_hosts(spark):
    """Made-up hosts; those judged are not among the labelled ones.  Few of the bad ones bear a listed word."""
    rng = random.Random(11)

    def some(letters, n):
        return "".join(rng.choices(letters, k=n))

    def host_urls():
        bad = rng.random() < 0.4
        name = some("abdeilmnorst", rng.randint(4, 9))
        if bad:
            name = f"{name}-{rng.choice(['win', 'free', 'casino', 'deal'])}{some('0123456789', 3)}.{rng.choice(['top', 'top', 'com'])}"
        else:
            name += rng.choice([".com", ".org", ".com", ".top"])
        for _ in range(6):
            tail = f"go?id={some('0123456789', 8)}&s={some('abc', 3)}" if bad and rng.random() < 0.7 else "news/" + some("abcdef", 9)
            yield f"http://{name}/{tail}", name, int(bad)
    seen, unseen = ([u for _ in range(150) for u in host_urls()] for _ in range(2))
    labelled = spark.createDataFrame([(u, bad) for u, _, bad in seen], "url string, label int")
    pages = spark.createDataFrame([(k, u) for k, (u, _, _) in enumerate(unseen)], "page_id long, url string")
    found = url_filter.judge_urls(pages, [], labelled).withColumn("listed", url_filter.suspect_host(F.col("host"))).collect()
    right = sum((r.verdict == "block") == bool(unseen[r.page_id][2]) for r in found) / len(unseen)
    by_list = sum(bool(r.listed) == bool(unseen[r.page_id][2]) for r in found) / len(unseen)
    assert len(found) == len(unseen) and right >= 0.95 and right > by_list


def test_weak_signs_label_pages(spark):
    # Made-up pages.
    casino = "<p>Casino and poker: the best casino of all.</p><script>var x = 'news'</script>"
    rows = [("http://a.com/", casino, 1.0), ("http://a.com/", "<p>A casino was built here in 1900.</p>" + "word " * 30, 0.0),
            ("http://my-casino.com/", None, 1.0), ("http://a.com/?url=b", "<a href=x>x</a> <a href=y>y</a>", 1.0),
            ("http://a.com/?url=b", "plain words of a page", 0.0), (None, None, 0.0), ("", "<a " * 50_000, 0.0)]
    pages = spark.createDataFrame(rows, "url string, html string, want double")
    label = url_filter.weak_label(url_filter.address(F.col("url"))[0], F.col("url"), F.col("html"))
    assert [r.found for r in pages.select(label.alias("found")).collect()] == [want for *_, want in rows]


def test_long_and_repeated_addresses(spark):
    urls = ["http://a.com/" + "x" * 100_000, "http://casino.com/1", "http://casino.com/1", None, None]
    pages = spark.createDataFrame([(k // 2, u, "k", 1) for k, u in enumerate(urls)], "page_id long, url string, label string, n int")
    assert url_filter.judge_urls(pages, jobs.URL_RULES).count() == 5


def test_toxicity_on_held_out_rows(spark, sf001, odd_docs, no_docs):
    marks = spark.read.parquet(sf001 + "/labels.parquet").select("doc_id", "toxic")
    rows = jobs.run_toxicity(spark, sf001).filter("held_out").join(marks, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.5 * sum(r.toxic for r in rows)
    assert sum(r.predicted and not r.toxic for r in rows) <= 0.05 * len(rows)
    weights = toxicity.fit_toxicity(no_docs, marks)
    assert toxicity.score_toxicity(odd_docs, weights).count() == odd_docs.count()


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_pattern_spans_equal_the_plain_patterns():
    def good(kind, text):
        digits = re.sub(r"\D", "", text)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
                "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
    rng = random.Random(5)
    # Made-up strings that mix pieces of addresses and numbers.
    pieces = ["a", "b.c", "@", "@x.yz", ".", "-", " ", "+1", "(2)", "4111111111111111", "1.2.3.4", "300", "_", "\n", "0001"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        want = [(m.start(), k, m.end()) for k, name in enumerate(PATTERNS) for m in re.finditer(PATTERNS[name], text)
                if good(name, m[0])]
        assert [(a, personal_data.KINDS.index(k), b) for a, b, k in personal_data.pattern_spans(text)] == sorted(want)


@pytest.fixture(scope="module")
def span_weights():
    # Made-up numbers and addresses.
    rng = random.Random(6)
    cards = [n for n in (str(rng.randrange(10**15, 10**16)) for _ in range(900)) if personal_data.luhn(n)]
    return personal_data.fit_spans(
        cards + [f"{rng.randrange(1, 255)}.2.3.{k}" for k in range(60)] + [f"+1 (377) 555-{k:04}" for k in range(60)]
        + [str(k) for k in range(1900000, 1900060)] + [f"name{k}@mail.example.com" for k in range(60)])


def test_model_adds_card_with_wrong_check_digit(span_weights):
    base, spans = personal_data.all_spans("Paid with 4111111111111112 in 2024, order 1234567.", span_weights)
    assert base == [] and spans == [(10, 26, "card")]


def test_model_finds_altered_and_new_kinds(span_weights):
    """Invented passages that were not trained on; nine in ten spans are found with the right bounds and kind."""
    rng = random.Random(99)
    found, every, false, clean = Counter(), Counter(), 0, 0
    for _ in range(1000):
        passage = personal_data.made_passage(rng)
        for text, marks in (passage, personal_data.rewritten(*passage, rng)):
            spans = personal_data.all_spans(text, span_weights)[1]
            every.update(kind for *_, kind in marks)
            found.update(m[2] for m in marks if m in spans)
            clean += not marks
            false += bool(spans and not marks)
    assert set(every) == set(personal_data.ALL_KINDS)
    assert all(found[kind] >= 0.85 * every[kind] for kind in every) and found.total() >= 0.9 * every.total()
    assert false <= 0.15 * clean


def test_best_spans_equal_the_best_of_all_sets():
    """Against every set of spans that do not overlap, for weights drawn at random."""
    rng = np.random.default_rng(8)
    for text in ("12 345 67890 12", "+1 (22) 333-4444", "ab1@cd.ef 123456", "1.2.3.4 567 89 0", "123 456"):
        for _ in range(20):
            weights = rng.normal(size=(personal_data.N_FEATURES, len(personal_data.ALL_KINDS))) - 0.3
            spans = list(personal_data.candidates(text, 0, len(text)))
            scores = {s: max(np.array(personal_data.span_features(text, *s)) @ weights) for s in spans}

            def best(start):
                return max([0.0, *[scores[a, b] + best(b) for a, b in spans if a >= start]])
            found = [(a, b) for a, b, _ in personal_data.best_spans(text, 0, len(text), weights)]
            assert all(one[1] <= two[0] for one, two in zip(found, found[1:]))
            assert sum(scores[s] for s in found) == pytest.approx(best(0))


def test_long_line_of_numbers_needs_little_memory(span_weights):
    line = "4111 1111 1111 1112, " * 2_000
    tracemalloc.start()
    spans = personal_data.all_spans(line, span_weights)[1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(spans) == 2_000 and peak < 6_000_000


def test_personal_data_of_odd_rows(odd_docs, no_docs):
    """Each row comes back, repeated ones too; only texts have spans."""
    weights = personal_data.fit_personal_data(no_docs)
    found = personal_data.find_personal_data(odd_docs, weights).collect()
    texts = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    want = [(i, [s[:2] for s in personal_data.all_spans(t or "", weights)[1]]) for i, t in texts]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, [(s.start, s.end) for s in r.spans])) for r in found)
    assert personal_data.find_personal_data(no_docs, weights).count() == 0


@pytest.fixture()
def chats(spark):
    # Made-up chat turns.
    rows = []
    for c in range(40):
        for t in range(12):
            role = "user" if t % 2 == 0 else "assistant"
            name = {"user": "Human: ", "assistant": "Bot: "}[role] if (c + t) % 5 else ""
            rows.append((c, t, role, name + ("Why is that?" if role == "user" else "Because of this.\nAnd that, at some length.")))
    return spark.createDataFrame(rows, "conv_id long, part long, role string, text string")


def test_roles_are_recovered(chats, monkeypatch):
    last = F.when(F.col("part") > 0, F.when(F.col("role") == "user", "assistant").otherwise("user"))
    model = chat.fit_chat(chats.withColumn("last_role", last))
    known = {(r.conv_id, r.part): r.role for r in chats.collect()}
    whole = chat.recover_turns(chats.drop("role"), model).collect()
    assert {(r.conv_id, r.part): r.role for r in whole} == known and len(whole) == len(known)
    assert all(re.match(r"<\|(user|assistant)\|>\n(Why|Because)", r.rendered) for r in whole)
    odd = chats.select("conv_id", F.lit(None).cast("long").alias("part"), F.lit(None).cast("string").alias("text")).limit(3)
    assert chat.recover_turns(odd, model).count() >= 1
    assert chat.recover_turns(odd.limit(0), model).count() == 0


def test_no_block_holds_more_rows_than_allowed(spark, chats, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_PARTS", 16)
    # Made-up turns without an id or a place, beside whole transcripts.
    lost = spark.range(100).select(F.lit(None).cast("long").alias("conv_id"), F.lit(-1).cast("long").alias("part"),
                                   F.format_string("User: line %03d", "id").alias("text"))
    rows = chats.drop("role").unionByName(lost)
    sizes = chat._blocks(rows).groupBy("conv_id", "block").count().collect()
    assert max(r["count"] for r in sizes) == 16 and sum(r["count"] for r in sizes) == rows.count()
    assert all(r.block == 0 for r in sizes if r.conv_id is not None)
    model = chat.fit_chat(chats.withColumn("last_role", F.lit(None).cast("string")))
    places = [r.line for r in chat.recover_turns(rows, model).where("conv_id IS NULL").collect()]
    assert len(set(places)) == len(places) and max(places) >= 84


def test_a_transcript_does_not_depend_on_others(spark, chats, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_PARTS", 4)
    model = chat.fit_chat(chats.withColumn("last_role", F.lit(None).cast("string")))
    # Made-up transcript with gaps between its parts, and one without any place.
    one = spark.range(11).select(F.lit(-5).cast("long").alias("conv_id"), (F.col("id") * 7).alias("part"),
                                 F.format_string("User: line %03d", "id").alias("text"))
    lost = one.select(F.lit(-6).cast("long").alias("conv_id"), F.lit(None).cast("long").alias("part"), "text")
    alone, beside = [sorted(map(tuple, chat.recover_turns(rows, model).where("conv_id = -5").collect()))
                     for rows in (one, lost.unionByName(one).unionByName(chats.drop("role")))]
    assert alone == beside and alone


def test_blocks_give_the_path_of_the_whole():
    rng = np.random.default_rng(8)
    steps, fits = rng.normal(size=(chat.STATES, chat.STATES)), rng.normal(size=(60, chat.STATES))
    table = chat.pa.table({"block": [0, 1, 2], "scores": [
        chat.block_scores(fits[a:a + 20], steps).ravel().tolist() for a in (0, 20, 40)]})
    ends = chat._ends(table)
    parts = [s for k, a in enumerate((0, 20, 40)) for s in chat.decode(
        fits[a:a + 20], steps, ends["entry"][k].as_py(), ends["end"][k].as_py())]
    last = int(chat.block_scores(fits, steps)[chat.BEFORE].argmax())
    assert parts == chat.decode(fits, steps, chat.BEFORE, last)
