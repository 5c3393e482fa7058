"""Allow and block pages by host and path rules held in a sorted digest array.

The rules lie in one file: their 64-bit xxhash keys in order, then the full
strings.  Each executor maps the file into memory and looks up whole batches of
candidate keys by binary search; a hit counts only if the stored string is the same.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
_VERDICTS = ("allow", "block")


def write_rules(rules: Sequence[tuple[str, str]], path: str) -> None:
    """Write (rule, verdict) pairs as a digest array; if a rule has both verdicts, block wins."""
    verdicts: dict[str, int] = {}
    for rule, verdict in rules:
        verdicts[rule] = max(verdicts.get(rule, 0), _VERDICTS.index(verdict))
    texts = [rule.encode() for rule in verdicts]
    keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype=np.uint64)
    order = np.argsort(keys, kind="stable")
    ends = np.cumsum([0, *(len(texts[i]) for i in order)]).astype(np.int64)
    marks = np.array(list(verdicts.values()), dtype=np.int64)[order]
    with open(path, "wb") as out:
        for part in (np.array([len(texts)], dtype=np.int64), keys[order], ends, marks):
            out.write(part.tobytes())
        out.write(b"".join(texts[i] for i in order))


class RuleFile:
    """A digest array mapped into memory."""

    def __init__(self, path: str):
        raw = np.memmap(path, dtype=np.uint8, mode="r")
        n = int(raw[:8].view(np.int64)[0])
        self.keys = raw[8 : 8 + 8 * n].view(np.uint64)
        self.ends = raw[8 + 8 * n : 16 + 16 * n].view(np.int64)
        self.verdicts = raw[16 + 16 * n : 16 + 24 * n].view(np.int64)
        self.texts = raw[16 + 24 * n :]

    def find(self, texts: Sequence[str]) -> np.ndarray:
        """Verdict number of the rule equal to each text, or -1."""
        found = np.full(len(texts), -1)
        if not len(texts) or not len(self.keys):
            return found
        coded = [t.encode() for t in texts]
        keys = np.array([xxhash.xxh64_intdigest(t) for t in coded], dtype=np.uint64)
        low, high = np.searchsorted(self.keys, keys, side="left"), np.searchsorted(self.keys, keys, side="right")
        for i in np.flatnonzero(high > low):
            for at in range(low[i], high[i]):  # more than one only when two rules share a digest
                if self.texts[self.ends[at] : self.ends[at + 1]].tobytes() == coded[i]:
                    found[i] = self.verdicts[at]
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, default: str = "allow") -> DataFrame:
    """Verdict of the longest fitting rule on every page.

    Needs ``url``.  A rule is a host followed by the start of a path, such as
    ``example.net/en/``; it fits that host and its subdomains when the url's path
    starts with the rule's.  Returns one row per input row: ``row`` (the input row
    without its url, as a struct, so no column name can clash), ``url``, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict`` (``default`` if none fits).  Of
    equally long rules, the one with the longer host counts.

    The caller holds the rules already; their file (about 24 bytes a rule besides its
    text) goes once to each executor, also to those that start later.
    """
    spark = pages.sparkSession
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    local = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="dealscope-")), name)
    write_rules(rules, local)
    spark.sparkContext.addFile(local)
    starts = sorted({len(rule[rule.index("/") :]) for rule, _ in rules})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleFile(SparkFiles.get(name))
        for batch in batches:
            owner, texts = [], []
            for row, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)):
                labels = host.split(".")
                for first in range(len(labels)):
                    domain = ".".join(labels[first:])
                    for n in starts:
                        if n <= len(path):
                            owner.append(row)
                            texts.append(domain + path[:n])
            hit = index.find(texts)
            best: list[tuple[str | None, str]] = [(None, default)] * batch.num_rows
            for i in np.flatnonzero(hit >= 0):
                row = owner[i]
                if best[row][0] is None or len(texts[i]) > len(best[row][0]):
                    best[row] = (texts[i], _VERDICTS[hit[i]])
            rule, verdict = zip(*best, strict=True) if best else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())], names=[*batch.schema.names, "rule", "verdict"])

    host, path = host_and_path(pages["url"])
    others = [pages[f"`{c}`"] for c in pages.columns if c != "url"]
    rows = pages.select(F.struct(*others).alias("row"), "url", host.alias("host"), path.alias("path"))
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("rule", StringType()), StructField("verdict", StringType())]))
