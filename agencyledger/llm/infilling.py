"""Fill-in-the-middle examples: texts cut in three and put in another order.

A text is cut after a number of units: characters, words or lines.  Where a
unit starts is a matter of character classes.  Every byte of a block of texts
gets a class that says whether a character, a word or a line starts there, and
the classes are kept in a wavelet matrix, which counts those of one class
before any place in a few steps, however long the block.  The counts of the
classes that start a unit add up to the number of units before a place, and
bisection on that number finds both cuts of all texts of a block together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agencyledger.session import ship_package

# What starts at a byte; a class is a sum of these.
CHARACTER, WORD, LINE = 1, 2, 4
UNITS = {"character": CHARACTER, "word": WORD, "line": LINE}
CLASSES = (0, CHARACTER, CHARACTER | WORD, CHARACTER | LINE, CHARACTER | WORD | LINE)
CLASS_BITS = 3
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"
BLOCK_BYTES = 1 << 22


class WaveletMatrix:
    """Counts of each class before any place of a sequence."""

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for bit in reversed(range(CLASS_BITS)):
            ones = classes >> bit & 1
            packed = np.zeros((len(classes) // 64 + 1) * 8, np.uint8)
            packed[:-(-len(classes) // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before))
            # The next level sees the zeros first, then the ones, each in order.
            classes = np.concatenate([classes[ones == 0], classes[ones == 1]])
        self.size = len(classes)

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        part = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return before[at >> 6] + np.bitwise_count(part)

    def rank(self, which: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` places are of class ``which``."""
        start = np.zeros_like(at)
        for bit, words, before in self.levels:
            ones, skipped = self._ones(words, before, at), self._ones(words, before, start)
            if which >> bit & 1:
                zeros = self.size - before[-1]
                at, start = zeros + ones, zeros + skipped
            else:
                at, start = at - ones, start - skipped
        return at - start


def byte_classes(body: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 texts in a row, which begin at ``starts``."""
    blank = (body == 32) | (body >= 9) & (body <= 13)
    after_blank, after_line = np.roll(blank, 1), np.roll(body == 10, 1)
    begins = starts[starts < len(body)]
    after_blank[begins] = after_line[begins] = True
    first = body & 0xC0 != 0x80
    return np.where(first, CHARACTER + WORD * (after_blank & ~blank) + LINE * after_line, 0).astype(np.uint8)


class Cutter:
    """Finds places in the texts that lie between ``bounds`` of ``body``."""

    def __init__(self, body: np.ndarray, bounds: np.ndarray, unit: int):
        self.starts, self.ends = bounds[:-1], bounds[1:]
        self.matrix = WaveletMatrix(byte_classes(body, self.starts))
        self.counted = [c for c in CLASSES if c & unit]
        self.skipped = self.before(self.starts)

    def before(self, at: np.ndarray) -> np.ndarray:
        """Units that start in the first ``at`` bytes."""
        return sum(self.matrix.rank(c, at) for c in self.counted)

    def units(self) -> np.ndarray:
        return self.before(self.ends) - self.skipped

    def cuts(self, after: np.ndarray) -> np.ndarray:
        """The last place of every text with no more than ``after`` units before it."""
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.before(middle) - self.skipped <= after
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def _blocks(texts: pa.Array):
    """Bytes, bounds and number of the texts in bounded blocks, each of whole texts."""
    texts = texts.cast(pa.large_binary())
    sizes = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())]).astype(np.int64)
    at = 0
    while at < len(texts):
        end = max(int(np.searchsorted(sizes, sizes[at] + BLOCK_BYTES, "right")) - 1, at + 1)
        yield at, end, b"".join(texts[at:end].to_pylist()), sizes[at:end + 1] - sizes[at]
        at = end


def _rearrange(unit: str, marks: tuple[str, str, str], spm_percent: int, names: list[str]):
    prefix_mark, suffix_mark, middle_mark = [m.encode() for m in marks]

    def run(batches):
        for batch in batches:
            rolls = np.stack([batch.column(f"h{k}").to_numpy() for k in range(1, 5)])
            for at, end, body, bounds in _blocks(batch.column("text")):
                part = batch.slice(at, end - at)
                cutter = Cutter(np.frombuffer(body, np.uint8), bounds, UNITS[unit])
                units = cutter.units()
                picks = np.sort(rolls[:2, at:end] % (units + 1), axis=0)
                first, second = cutter.cuts(picks[0]), cutter.cuts(picks[1])
                plain = part.column("plain").to_numpy(zero_copy_only=False)
                spm = rolls[3, at:end] % 100 < spm_percent
                out = []
                for a, b, c, d, keep, turn in zip(bounds.tolist(), first.tolist(), second.tolist(),
                                                  bounds[1:].tolist(), plain.tolist(), spm.tolist()):
                    pieces = [prefix_mark, body[a:b], suffix_mark, body[c:d], middle_mark, body[b:c]]
                    out.append(body[a:d] if keep else
                               b"".join(pieces[2:4] + pieces[:2] + pieces[4:] if turn else pieces))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(units),
                    pa.array(np.where(plain, PLAIN, np.where(spm, SPM, PSM)).tolist(), pa.string()),
                    pa.array(picks[0], mask=plain), pa.array(picks[1] - picks[0], mask=plain),
                    pa.array(out, pa.string())], names=names)
    return run


def fill_in_middle(docs: DataFrame, unit: str = "character", seed: int = 1, plain_percent: int = 10,
                   spm_percent: int = 20, marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every text as a fill-in-the-middle example.

    ``marks`` stand before the prefix, the suffix and the middle.  Form
    ``psm`` is prefix, suffix, middle; ``spm`` has the suffix first;
    ``plain`` texts stay as they are: those that are empty or hold a mark, and
    ``plain_percent`` of the others.  Both cuts and the form follow from
    ``seed`` and the document's id, so a run can be repeated.

    Returns one row per row of ``docs``: ``doc_id``, ``n_units``, ``form``,
    ``prefix_units``, ``middle_units`` (null if plain) and ``output``.  ``unit``
    is ``character`` (a code point), ``word`` or ``line``; what lies before a
    text's next unit goes with the part before it.  Null texts count as empty,
    null ids as an id without digits; rows of one id are cut by the same draw.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(docs[text_col], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))), 256)
    given = docs.select(docs[id_col].alias("doc_id"), text.alias("text"), digest.alias("digest"))
    rolls = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    held = F.lit(False)
    for mark in marks:
        held = held | F.contains("text", F.lit(mark))
    rows = given.select("doc_id", "text", held.alias("held"), *rolls).select(
        "doc_id", "text", "h1", "h2", "h3", "h4",
        ((F.col("text") == "") | F.col("held") | (F.col("h3") % 100 >= 100 - plain_percent)).alias("plain"))
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("n_units", T.LongType()),
        T.StructField("form", T.StringType()), T.StructField("prefix_units", T.LongType()),
        T.StructField("middle_units", T.LongType()), T.StructField("output", T.StringType())])
    return rows.mapInArrow(_rearrange(unit, marks, spm_percent, schema.names), schema)


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    prefix_mark, suffix_mark, middle_mark = [F.lit(m) for m in marks]

    def after(text: Column, mark: Column) -> Column:
        return F.split_part(text, mark, F.lit(2))

    def until(text: Column, mark: Column) -> Column:
        return F.split_part(text, mark, F.lit(1))
    middle = after(output, middle_mark)
    psm = F.concat(until(after(output, prefix_mark), suffix_mark), middle,
                   until(after(output, suffix_mark), middle_mark))
    spm = F.concat(until(after(output, prefix_mark), middle_mark), middle,
                   until(after(output, suffix_mark), prefix_mark))
    return F.when(form == PSM, psm).when(form == SPM, spm).otherwise(output)
