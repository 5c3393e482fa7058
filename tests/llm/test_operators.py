"""Corpus operators against plain versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dealscope.llm import licences, main_text, mixture, near_copies, neighbours, packing, quality_model, queries, repeats, rule_cascade, url_rules
from tests.compare import shuffled_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The last column clashes with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, row string, size int"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    passage, base = _words(rng, 120), _words(rng, 300).split()
    edited = [*base[:100], "changed", *base[101:]]
    rows = [(i, _words(rng, rng.randint(1, 200)), rng.choice("ab")) for i in range(40)]
    rows += [(100, " ".join(base), "a"), (101, " ".join(edited), "b"), (102, " ".join(base), None)]
    rows += [(110 + i, f"{_words(rng, 30)}\n{passage}\n{_words(rng, 40 * i)}", "c") for i in range(3)]
    rows += [(200, None, "a"), (201, "", None), (202, "  \n ", "b"), (203, "one", "b"), (None, "text without an id", "a")]
    rows += [(204, "same " * 900, "c"), (205, _words(rng, 30_000), "c"), rows[3], rows[3]]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, s, "en", len(t or ""), "x", 1) for i, t, s in texts], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets_and_never_repeats_too_often(docs, texts):
    rows = mixture.curriculum(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == len(texts)
    total = sum(len(WORD.findall(t or "")) for _, t, _ in texts)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(target, abs=1)
        assert target <= 3 * next(r.source_size for r in rows if r.source == source) + 1e-6
    assert all(r.taken <= 3 * r["size"] for r in rows)


def test_capped_excess_goes_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490)], "source string, source_size long")
    assert {r.source: round(r.target, 6) for r in mixture.source_targets(sizes).collect()} == {"a": 30.0, "b": round(970 * 2 / 3, 6), "c": round(970 / 3, 6)}


def test_training_order_holds_the_words_taken(docs):
    plan = mixture.curriculum(docs)
    used = mixture.in_training_order(plan)
    assert used.columns == docs.columns
    assert used.select(F.sum(mixture.n_words())).first()[0] == plan.select(F.sum("taken")).first()[0]


def test_mix_shuffles_texts_only_for_those_who_read_them(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    carried = shuffled_columns(queries.source_mix(spark, str(tmp_path)))
    assert carried and not [columns for columns in carried if "text:string" in columns]
    whole = shuffled_columns(mixture.curriculum(spark.read.parquet(f"{tmp_path}/documents.parquet")))
    assert len([columns for columns in whole if "text:string" in columns]) == 1


def test_mix_keeps_null_and_empty_sources_apart(spark):
    docs = spark.createDataFrame([(1, "a b", None), (1, "a b", None), (None, "a b c", ""), (2, None, ""), (3, "a", "x")], "doc_id long, text string, source string")
    rows = mixture.curriculum(docs).select("row.*", "size", "source_size").collect()
    assert Counter(map(tuple, rows)) == {(1, "a b", None, 2, 4): 2, (None, "a b c", "", 3, 3): 1, (2, None, "", 0, 3): 1, (3, "a", "x", 1, 1): 1}


def test_url_rules(spark):
    urls = ["http://a.net/x", "https://WWW.Example.net/en/1?q=/de/", "http://example.com/de/1", "http://x.org/fr/2#a", "http://badexample.com/de/1", "no scheme", "", None, "http://a.net"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "host long, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages).orderBy("row.host").collect()]
    assert found[:4] == [("a.net", "/x", "net/", "block"), ("www.example.net", "/en/1", "example.net/en/", "allow"), ("example.com", "/de/1", "example.com/de/", "block"), ("x.org", "/fr/2", "org/fr/", "allow")]
    assert found[4:] == [("badexample.com", "/de/1", None, "allow"), *[("", "", None, "allow")] * 3, ("a.net", "", None, "allow")]


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = (
        '<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="sidebar"><p>Links here</p></div>'
        "<article><h1>A &amp; B</h1><p>First \n <b>bold</b> line.<p>Second&eacute;.</p><script>var a='<p>no</p>'</script></article>"
        '<section class="comments"><p>I disagree.</p></section><footer>Imprint</footer>'
    )
    pages = spark.createDataFrame([(1, page, "t"), (2, None, "t"), (3, "", "t"), (4, "<p", "t")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).select("row.page_id", "text").collect()}
    assert found[1] == "A & B\nFirst bold line.\nSecondé."
    assert found[2] == found[3] == ""


def test_text_after_and_inside_embedded_elements_is_read():
    page = (
        '<article><p>One <svg width="1"/>two.</p><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> be <math/>given.</p>'
        "<p><canvas>A chart.</canvas></p><object><p>A film.</p></object><svg><path/></svg><p>Last.</p></article>"
    )
    assert [b.text for b in main_text.blocks_of(page)] == ["One", "two.", "Let x=1 be given.", "A chart.", "A film.", "Last."]


@pytest.fixture(scope="module")
def labeller():
    return main_text.train()


@pytest.mark.parametrize(("unnamed", "least"), [(0.0, 0.98), (1.0, 0.95)])
def test_labeller_is_right_on_unseen_pages(labeller, unnamed, least):
    features, pages = main_text.Features(), main_text.template_pages(300, seed=77, unnamed=unnamed)
    labels = labeller.label([features(main_text.blocks_of(page)) for page, _ in pages])
    assert np.mean(np.concatenate(labels) == np.concatenate([roles for _, roles in pages])) > least


@pytest.mark.parametrize("shape", ['<div class="entry"><p>{}</p><p>{}</p></div>', "<div><div>{}</div><div>{}</div></div>", '<section id="q7"><p>{}</p><p>{}</p></section>', '<div class="blurb-zone"><p>{}<p>{}</div>'])
def test_articles_are_found_without_telling_names(labeller, shape):
    lines = ["The council met on Monday to discuss the budget.", "It will vote next week, the mayor said."]
    menu = '<div class="k1"><div><a href="/">Home</a></div><div><a href="/n">News</a></div></div>'
    blocks = main_text.blocks_of(f'<body class="has-sidebar">{menu}{shape.format(*lines)}<div><a href="/i">Imprint</a></div>')
    kept = labeller.label([main_text.Features()(blocks)])[0]
    assert [b.text for b, main in zip(blocks, kept, strict=True) if main] == lines


def test_rule_measures_match_a_plain_count(docs):
    for row in rule_cascade.judge(docs.withColumn("copy", F.col("text"))).select("row.copy", *rule_cascade.MEASURES, "base_failed", "kept").collect():
        text = row.copy or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert row[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_packing_loses_no_token(docs, texts):
    import tiktoken

    encoding = tiktoken.Encoding("plain", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=packing.read_ranks(), special_tokens={})
    pieces = packing.pack(docs, group_tokens=20_000).collect()
    assert sum(p.length for p in pieces) == sum(len(encoding.encode_ordinary(t or "")) + 1 for _, t, _ in texts)
    long = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == 205), key=lambda p: p.start))
    assert np.frombuffer(long, "<u4").tolist() == [*encoding.encode_ordinary(texts[-3][1]), 1]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.SEQUENCE_TOKENS


def test_packed_sequences_keep_the_training_order(spark, tmp_path):
    """Later files are larger, so they are read first."""
    rng = random.Random(8)
    rows = spark.createDataFrame([(i, _words(rng, 5 + i // 4)) for i in range(800)], "doc_id long, text string")
    rows.repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/docs")
    pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    stretches = {}
    for p in pieces:
        stretches.setdefault(p.sequence_id >> 40, set()).add(p.doc_id)
    assert len(stretches) > 4
    assert [i for _, ids in sorted(stretches.items()) for i in sorted(ids)] == list(range(800))

def test_added_tokens_in_texts_match_the_tokenizer_file(spark):
    """The end marks in these texts are made up for the test."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    texts = ["see <|endoftext|> here", "<|endoftext|><|endoftext|>\n\n x", "a  <|endoftext|>  b", "no <|endoftext |> mark"]
    for p in packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        assert np.frombuffer(p.ids, "<u4").tolist() == [*tokenizer.encode(texts[p.doc_id], add_special_tokens=False).ids, packing.END_TOKEN]

def test_ids_equal_those_of_the_tokenizer_file(texts):
    """Also around white space that is longer than the split pattern can step back over."""
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    encode = packing.text_encoder(packing.read_ranks(), packing.read_added_tokens())
    spaces, lines = " " * 2_000_000, "\n" * 2_000_000
    odd = [f"a{spaces}b 1", f"{lines}it's", f"end{lines} ", f"x{spaces}<|endoftext|>{spaces}", f"{spaces}\u3000\n- y", "\x1c" * 20_000 + " z"]
    for text in [t for _, t, _ in texts if t] + odd:
        assert np.array_equal(encode(text), plain.encode(text, add_special_tokens=False).ids)


def test_quality_network_learns_marks():
    rng = random.Random(1)
    clean = [_words(rng, rng.randint(5, 150)) for _ in range(300)]
    junk = [re.sub(" ", "*** ", _words(rng, rng.randint(5, 150))) for _ in range(300)]
    net = quality_model.fit([quality_model.chunked(np.frombuffer(t.encode(), np.uint8)) for t in clean[:200] + junk[:200]], np.repeat([1.0, 0.0], 200).astype(np.float32), epochs=6)
    import pyarrow as pa

    scores = quality_model._score_texts(net, pa.array([*clean[200:], *junk[200:], None, ""]))
    assert (scores[:100] >= 0.3).mean() > 0.97
    assert (scores[100:200] < 0.3).mean() > 0.97
    assert np.isfinite(scores).all()


def test_quality_training_reads_long_texts_and_repeated_ids(spark, monkeypatch):
    """Every text of one class is long, and one id of the other class stands on thousands of rows."""
    rows = [(i, f"{i} " + "word " * 30_000, 1) for i in range(1, 20)] + [(i, f"{i} *** ***", 0) for i in range(20, 40)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(21, f"copy {n} ***") for n in range(20_000)] + [(22, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(23, 1), (24, None)], "doc_id long, quality int")
    seen = {}
    monkeypatch.setattr(quality_model, "fit", lambda parts, marks: seen.update(parts=parts, marks=marks))
    quality_model.train(docs, labels)
    learned = [mark for doc, _, mark in rows if doc != 23 and zlib.crc32(str(doc).encode()) % 5]
    assert seen["marks"].tolist() == learned
    assert {len(p) for p, mark in zip(seen["parts"], learned, strict=True) if mark} == {quality_model.HELD_CHUNKS}


def test_neighbours_reach_the_true_ones(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [1.0]), (2004, vectors[0].tolist()), (2004, vectors[0].tolist())]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        near = units @ units[q]
        near[q] = -1
        hits += len(set(np.argsort(-near)[:5].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 5 * 30
    assert next(r.vec_id for r in found if r.query_id == 0 and r["rank"] == 1) == 2004


@pytest.mark.parametrize("length", [400, 250, 90])
def test_repeats_match_a_plain_search(docs, texts, length):
    coded = [(t or "").encode() for _, t, _ in texts]
    counts = Counter(t[p : p + length] for t in coded for p in range(len(t) - length + 1))
    expected = []
    for text in coded:
        covered = np.zeros(len(text), dtype=bool)
        for p in range(len(text) - length + 1):
            if counts[text[p : p + length]] > 1:
                covered[p : p + length] = True
        expected.append((bytes(np.frombuffer(text, np.uint8)[~covered]), int(covered.sum())))
    found = [(bytes(r.kept), r.n_removed) for r in repeats.without_repeats(docs, length).collect()]
    assert sorted(found) == sorted(expected)


def test_no_task_holds_a_crowded_core(docs, monkeypatch):
    def removed():
        return sorted((bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.without_repeats(docs).collect())

    def nothing_arrives(length):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    raise ValueError("one task got the surroundings of a crowded core")
                yield from ()

        return run

    expected = removed()
    monkeypatch.setattr(repeats, "CROWD", 1)
    monkeypatch.setattr(repeats, "_bucket_batches", nothing_arrives)
    assert removed() == expected

def test_licence_phrases_and_notices(spark):
    texts = ["Under the MIT\nLicense. Or the Apache-License!", f"intro\n{licences.NOTICES['bsd'].upper()}", "summit license", None, ""]
    rows = licences.scan_licences(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "labels long, text string")).orderBy("row.labels").collect()
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (8, 2, 2, 6, ["apache", "mit"])
    assert (rows[1].base_labels, rows[1].labels, rows[1].score) == ([], ["bsd"], 1.0)
    assert all((r.n_base, r.first_word, r.labels, r.score) == (0, None, [], 0.0) for r in rows[2:])


def test_wrapped_licence_notices_are_found(spark):
    """Made-up source headers: notices wrapped at 40 and 72 columns behind comment marks, and their words far apart."""
    rows = []
    for label, notice in licences.NOTICES.items():
        for width, mark in ((72, " * "), (40, "dnl ")):
            rows.append((label, "/*\n" + "\n".join(mark + line for line in textwrap.wrap(notice, width)) + "\n*/\nint main() {}"))
        rows.append((None, f" {'other ' * 30}\n".join(notice.replace("License", "").split())))
    found = licences.scan_licences(spark.createDataFrame(rows, "label string, text string"), phrases={"no such phrase": "none"}).select("row.label", "labels", "score").collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.labels, r.score) == (([r.label], 1.0) if r.label else ([], 0.0))


def test_near_copies_share_a_class(docs, texts):
    found = near_copies.near_copy_classes(docs).collect()
    assert len(found) == len(texts)
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[100] == classes[101] == classes[102] == 100
    assert classes[200] == classes[201] == 200
    assert len({classes[i] for i in range(40)}) == 40
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(classes.values()))


def test_short_near_copies_are_found(spark):
    """A text of 8 to 14 words and the same text with one word more are at least 0.8 alike."""
    rng, rows = random.Random(5), []
    for i in range(70):
        text = _words(rng, 8 + i % 7)
        rows += [(2 * i, text), (2 * i + 1, f"{text} more")]
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(140)}

def test_classes_with_the_same_smallest_id_stay_apart(spark):
    rng = random.Random(6)
    a, b = _words(rng, 60), _words(rng, 60)
    rows = [(1, a), (2, f"{a} more"), (1, b), (3, f"{b} more")]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(1, a), (1, b)])

def test_near_copies_in_a_large_group_are_all_found(spark):
    """Many texts share a long passage; the few that are alike as a whole are classed as a comparison of all pairs says."""
    rng = random.Random(11)
    passage, texts = _words(rng, 200), []
    for i in range(60):
        own = _words(rng, 60).split()
        texts.append(f"{passage} {' '.join(own)}")
        if i % 4 == 0:
            own[rng.randrange(60)] = "edited"
            texts.append(f"{passage} {' '.join(own)}")
    windows = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(windows[a] & windows[b]) >= 0.8 * len(windows[a] | windows[b]):
                expected = [expected[a] if c == expected[b] else c for c in expected]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(frame).collect()}
    assert len(set(expected)) == 60
    assert [found[i] for i in range(len(texts))] == expected


def test_empty_tables_give_empty_results(nothing):
    for result in (
        mixture.curriculum(nothing), rule_cascade.judge(nothing), packing.pack(nothing), repeats.without_repeats(nothing), licences.scan_licences(nothing), near_copies.near_copy_classes(nothing),
        quality_model.score(nothing, quality_model.ByteNetwork.fresh(1)), neighbours.nearest(nothing.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), F.lit(True)),
    ):
        assert result.count() == 0


def test_pipeline_runs_on_the_tables(spark, sf0001):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near_copies", "passages", "mix", "pack"]
    assert corpus_pipeline.run(spark, sf0001).where("length > 0").count() > 0
