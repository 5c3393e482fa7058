"""Pack tokenised documents into training sequences with little padding.

First-fit decreasing: pieces go, longest first, into the first sequence with
room.  A tournament tree over the free room of the sequences finds that one in
logarithmic time.  Documents are dealt into groups that are packed
independently, so nothing needs to see the whole corpus: at random, or as
consecutive stretches where their order matters.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.staging import partitions

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
GROUP_TOKENS = 2_000_000  # documents are packed together until they hold this many tokens
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# How the byte-pair vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the split pattern means it.  Runs from this length on are encoded on their own,
# because the pattern steps back over a run one character at a time and gives up on a million.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of every item, and the number of bins.  No item may exceed ``capacity``."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # room[1] is the winner: the most room in any bin
    bins, offsets, used = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        used = max(used, node - leaves + 1)
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets, used


def read_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Byte-pair ranks of the vocabulary file in ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}


def read_added_tokens(tokenizer_dir: str | None = None) -> dict[str, int]:
    """Strings that are one token wherever a text holds them, such as an end mark, from the same folder."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def text_encoder(ranks: dict[bytes, int], added: dict[str, int]) -> Callable[[str], np.ndarray]:
    """Function from a text of any length to its token ids."""
    import tiktoken

    encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    unsplit = tiktoken.Encoding("byte-bpe-unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    marks = tuple(added)

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last character of a run goes with what follows, unless the text or an added token ends it.
            last = run.end() == len(text) or text.startswith(marks, run.end())
            end = run.end() if last else run.end() - 1
            parts += [encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"), unsplit.encode_to_numpy(text[run.start() : end])]
            at = end
        rest = encoding.encode_to_numpy(text[at:], allowed_special="all")
        return np.concatenate([*parts, rest]) if parts else rest

    return encode


_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _packed(group: list[tuple[int | None, np.ndarray]], capacity: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Cut a group's documents into pieces and pack them; also the next free sequence number."""
    pieces = [(doc, start, min(capacity, len(ids) - start), ids) for doc, ids in group for start in range(0, len(ids), capacity)]
    bins, offsets, used = first_fit_decreasing(np.array([p[2] for p in pieces], dtype=np.int64), capacity)
    columns = [
        pa.array([p[0] for p in pieces], pa.int64()),
        pa.array([p[1] for p in pieces], pa.int64()),
        pa.array([p[2] for p in pieces], pa.int64()),
        pa.array([p[3][p[1] : p[1] + p[2]].tobytes() for p in pieces], pa.binary()),
        pa.array([len(p[3]) for p in pieces], pa.int64()),
        pa.array(bins + first_sequence),
        pa.array(offsets),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]), first_sequence + used


def _pack_batches(ranks: dict[bytes, int], added: dict[str, int], capacity: int, group_tokens: int, end_token: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks, added)
        sequence = TaskContext.get().partitionId() << 40
        group: list[tuple[int | None, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(text.as_py() or "")
                group.append((doc, np.append(ids, end_token).astype("<u4")))
                held += len(ids) + 1
                if held >= group_tokens:
                    packed, sequence = _packed(group, capacity, sequence)
                    group, held = [], 0
                    yield packed
        if group:
            yield _packed(group, capacity, sequence)[0]

    return run


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS, end_token: int = END_TOKEN, in_order: bool = False) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``capacity`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end token),
    ``sequence_id`` and ``offset`` in that sequence; pieces fill a sequence from 0 without gaps.

    A null text counts as empty and still gets its end token.  A document longer
    than a sequence is cut into full sequences and a rest.  Rows are dealt
    round-robin, so repeated ids and large groups of copies spread evenly.  The
    vocabulary is read once by the caller (about 1 MB) and travels with the job.

    With ``in_order``, rows are taken as they were written: each group is a stretch of
    consecutive rows, and sequences are numbered along them.  ``docs`` must then be
    a table as read from its files, whose names sort in the order of their rows.
    """
    columns, width = [docs["doc_id"].cast("long").alias("doc_id"), docs["text"]], partitions(docs.sparkSession)
    if in_order:
        # Spark reads large files first and several in one task, so the row's place is taken from its file.
        place = {"file": F.substring_index(F.input_file_name(), "/", -1), "block": F.input_file_block_start(), "line": F.monotonically_increasing_id()}
        placed = docs.select(*columns, *[value.alias(name) for name, value in place.items()])
        dealt = placed.repartitionByRange(width, *place).sortWithinPartitions(*place).select("doc_id", "text")
    else:
        dealt = docs.select(*columns).repartition(width)
    return dealt.mapInArrow(_pack_batches(read_ranks(tokenizer_dir), read_added_tokens(tokenizer_dir), capacity, group_tokens, end_token), _PIECES)
