"""Phrases, target resampling and benchmark passages against plain versions, on made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from dealscope.llm import collocations, contamination, queries, resampling
from tests.compare import shuffled_columns

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# The last columns clash with names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, row string, n_words int, id long, f long"
ITEMS = "item_id long, text string, words string"


def words_of(text):
    return WORD.findall((text or "").translate(SMALL))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    vocabulary = ["the", "of", "New", "York", "É", "é", "straße", "a", "b2", "x-y", "it's", "ÀB", "co", "op"]
    rows = []
    for i in range(120):
        words = rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randint(0, 90))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b", "\xa0"]) for w in words)
        rows.append((i, text, rng.choice(["en", "en", "de", None])))
    rows += [(200, None, "en"), (201, "", None), (202, " .,\n ", "fr"), (203, "one", "fr"), (None, "New York, New York is a town of its own kind " * 4, "en")]
    return [*rows, (204, "so so so so " * 3000, "en"), rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, lang, "x", 1, 2, 3) for i, t, lang in texts], DOCS).repartition(5)


@pytest.fixture(scope="module")
def items(spark, texts):
    whole = words_of(texts[5][1] + texts[6][1])
    rows = [(1, " ".join(whole)), (2, "NEW york: New York; is a town"), (2, "town of its own"), (3, None), (4, ""), (5, "one")]
    rows += [(6, texts[9][1]), (None, texts[9][1]), (7, "words that nobody wrote in any text at all, ever before"), (8, "so so"), (8, "so so")]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], ITEMS)


def plain_phrases(texts, longest, least, covered):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inner = {p[i : i + k] for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * f[p] >= covered * f[p[i : i + k]]}
        scored = []
        for p in set(found) - inner:
            cuts = [(10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            scored.append((-min(cuts)[0], -f[p], " ".join(p).encode(), *min(cuts)[2:]))
        rows += [(lang, rank, s[2].decode(), -s[1], s[3], s[4], total[lang], -s[0]) for rank, s in enumerate(sorted(scored), 1)]
    return sorted(rows)


@pytest.mark.parametrize("longest", [2, 3, 5])
def test_phrases_match_a_plain_count(docs, texts, longest, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 2000)  # many blocks, and texts that are cut between pieces
    expected = plain_phrases(texts, longest, 4, 50)
    assert sorted(map(tuple, collocations.collocations(docs, longest, least=4).collect())) == expected
    top = collocations.collocations(docs, longest, least=4, top=7)
    assert sorted(map(tuple, top.collect())) == [row for row in expected if row[1] <= 7]


def test_scores_stay_exact_beyond_64_bits(spark):
    rows = spark.createDataFrame([(3_000_000_019, [3_000_000_021, 3_000_000_019], [3_000_000_020, 3_000_000_019])], "f long, starts array<long>, ends array<long>")
    score = rows.select(collocations._weakest_cut(2).alias("cut")).first().cut.score
    assert score == 10**6 * 3_000_000_019**2 // (3_000_000_021 * 3_000_000_020) == 999_999


def test_draw_matches_a_plain_version(docs, items, texts):
    def features(text):
        words = words_of(text)
        return [zlib.crc32(w.encode()) % 50 for w in [*words, *map(" ".join, zip(words, words[1:]))]]

    own, target = Counter(), Counter()
    for _, text, _ in texts:
        own.update(features(text))
    for row in items.collect():
        target.update(features(row.text))
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (own.total() + 50) / ((own[b] + 1) * (target.total() + 50)))) for b in range(50)}
    expected = []
    for doc_id, text, _ in texts:
        found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        expected.append((doc_id, len(found), weight, weight + resampling._noise(doc_id, 7), len(words_of(text))))
    able = sorted((r for r in expected if r[-1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = Counter((*r[:4], rank) for rank, r in enumerate(able[: 25 * len(able) // 100], 1))
    drawn.update((*r[:4], None) for r in [*able[25 * len(able) // 100 :], *(r for r in expected if r[-1] < 20)])
    assert Counter(map(tuple, resampling.resample(docs, items, buckets=50).collect())) == drawn


def test_equal_scores_go_to_the_smaller_id(spark):
    scored = spark.createDataFrame([(i, 30, 1, 0, 5 if i else 9) for i in range(9)] + [(None, 30, 1, 0, 5), (50, 1, 1, 0, 99)], "doc_id long, n_words long, n_features long, weight long, score long")
    ranks = {r.doc_id: r["rank"] for r in resampling._ranked(scored, 50, 20).collect()}
    assert ranks == {0: 1, 1: 2, 2: 3, 3: 4, 4: 5, 5: None, 6: None, 7: None, 8: None, None: None, 50: None}


def test_passages_match_a_plain_search(docs, items, texts):
    windows = defaultdict(set)
    for row in items.collect():
        words = words_of(row.text)
        for i in range(len(words) - min(10, len(words)) + 1) if words else ():
            windows[tuple(words[i : i + 10])].add(str(row.item_id) if row.item_id is not None else "")
    expected = Counter()
    for doc_id, text, _ in texts:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                owners = windows.get(tuple(words[i : i + size]))
                if owners:
                    found |= owners
                    hit.update(range(i, i + size))
        expected[doc_id, len(words), len(hit), tuple(sorted(found))] += 1
    rows = contamination.find_passages(docs, items).select("row.doc_id", "row.n_words", "n_words", "n_hit", "items", "near_items").collect()
    assert Counter((r[0], r[2], r.n_hit, tuple(r["items"])) for r in rows) == expected
    assert sum(n for (_, _, hit, _), n in expected.items() if hit) > 5
    assert all(set(r["items"]) <= set(r.near_items) for r in rows)


def test_an_edited_passage_is_near(spark):
    passage = [f"w{i}" for i in range(14)]
    edited = [*passage[:6], "new", *passage[6:8], *passage[9:]]
    docs = spark.createDataFrame([(1, " ".join(edited)), (2, " ".join(passage)), (3, " some other words here ".join(passage))], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(passage))], "item_id long, text string")
    rows = {r.doc_id: r for r in contamination.find_passages(docs, items).select("row.doc_id", "n_hit", "items", "near_items").collect()}
    assert [(r.n_hit, r["items"], r.near_items) for r in (rows[1], rows[2], rows[3])] == [(0, [], ["5"]), (14, ["5"], ["5"]), (0, [], [])]


def test_texts_are_not_shuffled_to_report_passages(spark, docs, items, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    carried = shuffled_columns(queries.benchmark_leaks(spark, str(tmp_path)))
    assert carried and not [columns for columns in carried if "text:string" in columns]


def test_words_of_texts_are_shuffled_once(docs, items):
    index = contamination.index_passages(docs, items)
    carried = shuffled_columns(contamination.exact_matches(docs, index, contamination.agreeing_places(index)))
    assert len([columns for columns in carried if re.search("position:int,(term|form):string>", columns)]) == 1


def test_places_of_edited_and_repeated_texts(spark):
    passage = [f"w{i}" for i in range(14)]
    edited = " ".join([*passage[:6], "new", *passage[6:8], *passage[9:]])
    docs = spark.createDataFrame([(1, edited), (2, " ".join(passage)), (2, " ".join(passage)), (None, None), (3, "w1 w2")], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(passage))], "item_id long, text string")
    places = contamination.agreeing_places(contamination.index_passages(docs, items))
    assert places.count() == places.distinct().count()
    rows = contamination.find_passages(docs, items).select("row.doc_id", "n_hit", "items", "near_items").collect()
    assert Counter((r.doc_id, r.n_hit, *r["items"], *r.near_items) for r in rows) == {(1, 0, "5"): 1, (2, 14, "5", "5"): 2, (None, 0): 1, (3, 0): 1}


def test_empty_tables(spark, docs, items, texts):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert collocations.collocations(no_docs, top=5).isEmpty()
    assert resampling.resample(no_docs, items).isEmpty()
    assert resampling.resample(docs, no_items).count() == len(texts)
    assert contamination.find_passages(no_docs, items).isEmpty()
    assert contamination.find_passages(docs, no_items).where("n_hit > 0 or size(near_items) > 0").isEmpty()
    assert contamination.find_passages(docs, no_items).count() == len(texts)
