"""Line-first cleaning of documents, as column expressions only.

Every line is judged on its own: it must be punctuated like prose, and must not
be navigation, mostly boilerplate, symbol noise or shouting.  Only for
punctuation, a line that was wrapped counts together with those it runs on to.  Lines that fail are
removed, and a document that loses too large a part of its words with them is
rejected.  Two rules on the whole text come first: too few words, or too many
words in repeated phrases.

All of it runs in the scan's own stage, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agencyledger.llm.text import WORD, bind, without_spaces, word_count, words

SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
PHRASE = 3
MAX_LOST = 0.5

# Full stops, question and exclamation marks of the world's writing systems.
MARKS = ".!?…。！？．｡।॥؟۔։።፧፨។៕။༎།᙮᠃᠉܀߹꓿꘎꛳"
CLOSING = r"""["'»”’」』）)\]]"""
# A closing mark, perhaps followed by quotes or brackets.
PROSE_END = rf"[{MARKS}:;：；؛፤]{CLOSING}*\s*$"
SENTENCE_END = rf"[.!?…]{CLOSING}*(?=\s|$)|[{MARKS[4:]}]"
SENTENCE_WORDS = 40
# Lines of this many characters can hold a sentence, or be wrapped; ideographs are twice as wide.
LONG = r"[^\n]{40}|[\u3000-\u9fff\uac00-\ud7a3\uff00-\uffef]{20}"
# Thai and Lao write sentences without marks.
UNMARKED = r"(?:[\u0e00-\u0eff] ?){30}"
# Line breaks after a short line or a closing mark; at others the text runs on.
BREAK = rf"\n(?:(?<!(?:{LONG})\n)|(?<=[{MARKS}:;：；؛፤]{CLOSING}{{0,3}}\s{{0,3}}\n))"
# Marks that separate the entries of menus, breadcrumbs and tables.
SEPARATOR = r"[|»›•·>]"
# Phrases that sites repeat on every page; single words would also meet articles about them.
# The first letters of all phrases come first, which makes the search twice as fast.
BOILERPLATE = (
    r"(?i)\b(?=[abcejlmoprstw])(all rights reserved|(we|(site|page|website) uses?|by using|accept|allow|manage)( use| all| our)? cookies"
    r"|(cookie|privacy) (policy|notice|settings)|terms of (use|service)"
    r"|(enable|requires?|turn on) javascript|javascript (is|must be|to be) (disabled|enabled|required)"
    r"|(this \w+ is )?(licensed|released) under( (the|an?))?( (creative commons|cc|mit|apache|gnu|bsd)\b)?"
    r"|subscribe (now|today|here|to (our|the|this))|(please|must|or) (sign|log) ?(in|up)"
    r"|(sign|log) ?(in|up) (now|here|or|to (continue|comment|post|view|read|your)|for (our|free|the))"
    r"|(subscribe|log ?in|sign (in|up))(?=\W*$)|click here|read more|share this"
    r"|lorem ipsum( dolor sit amet,? consectetur adipi\w+ elit"
    r"(,? sed do eiusmod tempor incididunt ut labore et dolore magna aliqua)?)?)\b")
EMPHASIS = r"[!?]{2,}"


def repeated_phrase_words(w: Column, size: int = PHRASE) -> Column:
    """How many words of ``w`` lie in a run of ``size`` words that occurs twice or more."""
    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(size)]).alias("h"), i.alias("at")))

    def repeated(s: Column) -> Column:
        same = F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
        return F.array_sort(F.transform(same, lambda x: x["at"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda at, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - at, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(r: Column) -> Column:
        # Sorting brings equal runs together; texts without any skip it.
        hashes = F.transform(r, lambda x: x["h"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(r), 0).otherwise(
            bind(bind(F.array_sort(r), repeated), covered))
    return bind(w, lambda v: F.when(F.size(v) <= size, 0).otherwise(bind(runs(v), count))).cast("long")


def closed(passage: Column) -> Column:
    """Whether a closing mark ends a passage."""
    return F.right(F.rtrim(passage), F.lit(8)).rlike(PROSE_END)


def punctuated(passage: Column) -> Column:
    """Whether a line, or several that run on, has the marks that prose of its length has."""
    def enough(more: int) -> Column:
        marks = F.regexp_count(passage, F.lit(SENTENCE_END)) + more
        return marks * SENTENCE_WORDS >= F.regexp_count(passage, F.lit(WORD))
    return F.when(closed(passage), ~passage.contains("\n") | enough(1)).otherwise(
        passage.rlike(LONG) & (passage.rlike(SENTENCE_END) & enough(0) | passage.rlike(UNMARKED)))


def good_line(line: Column) -> Column:
    """Whether a line passes all rules but punctuation."""
    def few(pattern: str) -> Column:
        return ~line.rlike(pattern) | (F.regexp_count(line, F.lit(pattern)) * 5 <= F.regexp_count(line, F.lit(WORD)))
    phrases = F.array_join(F.regexp_extract_all(line, F.lit(BOILERPLATE), F.lit(0)), " ")
    own_words = ~line.rlike(BOILERPLATE) | (word_count(phrases) * 5 < word_count(line))
    return few(SEPARATOR) & few(SYMBOL) & few(EMPHASIS) & own_words


def good_lines(text: Column) -> Column:
    """The lines of ``text`` that pass all line rules, in order; those without words do."""
    def passing(passage: Column) -> Column:
        lines = F.split(passage, "\n", -1)
        return F.when(punctuated(passage), F.filter(lines, lambda line: ~line.rlike(WORD) | good_line(line))) \
            .otherwise(F.filter(lines, lambda line: ~line.rlike(WORD) | (closed(line) & good_line(line))))
    return F.flatten(F.transform(F.split(text, BREAK, -1), passing))


def quality_columns(text: Column, max_lost: float = MAX_LOST) -> dict[str, Column]:
    """Measures and verdict of a text, by name, in the order they build on each other.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` measure the whole text; ``clean_text`` is what the line
    rules leave; ``base_failed`` and ``kept`` are the verdicts.  A null text
    counts as empty and fails.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    clean = F.array_join(good_lines(text), "\n")
    return {
        "n_words": word_count(text),
        "word_chars": F.char_length(without_spaces(text)).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": bind(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"),
        "n_repeat_words": repeated_phrase_words(words(text)),
        "clean_text": clean,
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "kept": ~F.col("base_failed") & (word_count(F.col("clean_text")) >= (1 - max_lost) * F.col("n_words")),
    }


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  max_lost: float = MAX_LOST) -> DataFrame:
    """One row per row of ``docs``: its id and the columns of :func:`quality_columns`."""
    columns = quality_columns(F.col("text"), max_lost)
    measures = [column.alias(name) for name, column in columns.items() if name not in ("base_failed", "kept")]
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).select("doc_id", *measures) \
        .withColumn("base_failed", columns["base_failed"]).withColumn("kept", columns["kept"])


def clean_documents(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """The rows of ``docs`` that are kept, their text without the lines that fail.

    Other columns stay as they were.
    """
    columns = quality_columns(docs[text_col], max_lost)
    measured = F.array(F.struct(*[columns[name].alias(name) for name in ("n_words", "n_repeat_words", "clean_text")]))
    kept = F.filter(measured, lambda m: (m["n_words"] >= MIN_WORDS)
                    & (100 * m["n_repeat_words"] <= MAX_REPEAT_PERCENT * m["n_words"])
                    & (word_count(m["clean_text"]) >= (1 - max_lost) * m["n_words"]))
    # A plain filter would be moved below the measures and compute them twice.
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode_outer(kept).alias("__kept")) \
        .where("__kept is not null") \
        .select(*[F.col("__kept.clean_text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
