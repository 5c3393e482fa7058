"""Quality rules as a short-circuit cascade.

Rules differ in cost and in how much they reject.  Both are measured on a small
sample; the rules then run in order of rejections per second, each only on the
texts that all rules before it let pass.  The order changes the cost, never the
verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from dealscope.llm.bytespans import SpanHasher, mix, text_blocks, word_spans, word_windows

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
REPEAT_WINDOW = 5
SAMPLE_ROWS = 1000  # texts on which cost and selectivity are measured


class TextBlock:
    """Measures of a block of texts, each computed when first asked for."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1

    def rows(self, keep: np.ndarray) -> TextBlock:
        """The block of the rows marked in ``keep``."""
        if keep.all():
            return self
        sizes = np.diff(self.offsets)
        return TextBlock(self.data[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]))

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Marked bytes in each text."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return word_spans(self.data, self.offsets)

    @cached_property
    def hasher(self) -> SpanHasher:
        return SpanHasher(self.data)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.spans[2], minlength=self.n)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words: bytes that neither continue a character nor are white space."""
        space = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        return self.count(((self.data & 0xC0) != 0x80) & ~space)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(SYMBOLS[self.data])

    @cached_property
    def n_upper(self) -> np.ndarray:
        return self.count(UPPER[self.data])

    @cached_property
    def n_lower(self) -> np.ndarray:
        return self.count(LOWER[self.data])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.union1d(self.offsets[:-1][np.diff(self.offsets) > 0], breaks + 1)
        starts = starts[starts < len(self.data)]
        row = np.searchsorted(self.offsets, starts, side="right") - 1
        stop = np.append(breaks, len(self.data))
        ends = np.minimum(stop[np.searchsorted(stop, starts)], self.offsets[row + 1])
        word = np.append(self.spans[0], len(self.data))
        filled = word[np.searchsorted(word, starts)] < ends
        row, keys = row[filled], self.hasher(starts[filled], ends[filled])
        _, first = np.unique(mix(keys ^ mix(row.astype(np.uint64))), return_index=True)
        return np.bincount(row, minlength=self.n) - np.bincount(row[first], minlength=self.n)

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Words that equal the word before them."""
        starts, ends, rows = self.spans
        keys = mix(self.hasher(starts, ends) ^ mix(rows.astype(np.uint64)))
        return np.bincount(rows[1:][keys[1:] == keys[:-1]], minlength=self.n)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside five-word windows that occur twice or more in their text."""
        starts, ends, rows = self.spans
        windows, first = word_windows(self.hasher(starts, ends), rows, REPEAT_WINDOW)
        _, inverse, counts = np.unique(mix(windows ^ mix(rows[first].astype(np.uint64))), return_inverse=True, return_counts=True)
        again = first[counts[inverse] > 1]
        covered = np.zeros(len(starts), dtype=bool)
        for k in range(REPEAT_WINDOW):
            covered[again + k] = True
        return np.bincount(rows[covered], minlength=self.n)


Rule = Callable[[TextBlock], np.ndarray]

# Each rule marks the texts it rejects.
BASE_RULES: dict[str, Rule] = {
    "too_short": lambda t: t.n_words < 10,
    "repetitive": lambda t: 100 * t.n_repeat_words > 20 * t.n_words,
}
STYLE_RULES: dict[str, Rule] = {
    "symbols": lambda t: 100 * t.n_symbols > 5 * t.word_chars,
    "shouting": lambda t: t.n_upper > t.n_lower,
    "stutter": lambda t: 5 * t.n_stutters > t.n_words,
    "long_words": lambda t: t.word_chars > 25 * t.n_words,
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def cascade(block: TextBlock, rules: Sequence[tuple[str, Rule]], alive: np.ndarray) -> np.ndarray:
    """Number of the first rule that rejects each text, -1 if none; texts not ``alive`` are skipped."""
    verdict = np.full(block.n, -1)
    left, view = np.flatnonzero(alive), block.rows(alive)
    for number, (_, rule) in enumerate(rules):
        if not len(left):
            break
        rejected = rule(view)
        verdict[left[rejected]] = number
        left, view = left[~rejected], view.rows(~rejected)
    return verdict


def order_rules(docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on the first ``sample_rows`` rows, best first."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                for name, rule in rules.items():
                    began = time.perf_counter()
                    rejected[name] += int(rule(TextBlock(data, offsets)).sum())
                    spent[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(rules), "worth": [(rejected[r] + 0.5) / (spent[r] + 1e-9) for r in rules]})

    rows = docs.select("text").limit(sample_rows).repartition(1).mapInArrow(measure, "rule string, worth double")
    worth: dict[str, float] = {}
    for row in rows.collect():  # one small row per rule
        worth[row["rule"]] = worth.get(row["rule"], 0.0) + row["worth"]
    return sorted(rules, key=lambda name: -worth.get(name, 0.0))


def judge(docs: DataFrame, base: Mapping[str, Rule] = BASE_RULES, rules: Mapping[str, Rule] = STYLE_RULES, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Verdict of all rules on every document.

    Needs ``text``.  Returns one row per input row: ``row`` (the input row without
    its text, as a struct, so no column name can clash), the ``measures`` asked for, ``base_failed``
    (a ``base`` rule rejects the text), ``kept`` (no rule rejects it) and
    ``rejected_by`` (the first rule in cascade order that did; null if kept).

    Base rules and asked-for measures cover every text; the others run as a
    cascade on what the base rules pass.  Null and empty texts have no words
    and fail the rule on length.
    """
    order = order_rules(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        later = [(name, rules[name]) for name in order]
        names = [*base, *order]
        for batch in batches:
            row = batch.column("row")
            for first, data, offsets in text_blocks(batch.column("text")):
                block = TextBlock(data, offsets)
                verdict = np.full(block.n, -1)
                for number, rule in reversed(list(enumerate(base.values()))):
                    verdict[rule(block)] = number
                failed = verdict >= 0
                cut = cascade(block, later, ~failed)
                verdict = np.where(failed | (cut < 0), verdict, cut + len(base))
                reason = pa.array([names[v] if v >= 0 else None for v in verdict.tolist()], pa.string())
                values = [pa.array(getattr(block, m), pa.int64()) for m in measures]
                yield pa.RecordBatch.from_arrays([row.slice(first, block.n), *values, pa.array(failed), pa.array(verdict < 0), reason], names=["row", *measures, "base_failed", "kept", "rejected_by"])

    packed = docs.select("text", F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("row"))
    fields = [StructField("row", packed.schema["row"].dataType), *[StructField(m, LongType()) for m in measures]]
    fields += [StructField("base_failed", BooleanType()), StructField("kept", BooleanType()), StructField("rejected_by", StringType())]
    return packed.mapInArrow(run, StructType(fields))
