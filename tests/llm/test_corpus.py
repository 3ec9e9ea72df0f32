"""Archives, chats, licences, mixes and learnt scores on small rows made up for the tests."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from edflow.llm import co_training
from edflow.llm import web_archive as warc
from edflow.llm.chats import render_conversations
from edflow.llm.co_training import co_train, fit_labels, rate_documents, text_features
from edflow.llm.elias_fano import PairTrie
from edflow.llm.language_model import held_out, score_documents
from edflow.llm.licences import licence_notices
from edflow.llm.source_mix import mix_sources


def test_pages_survive_the_round_trip_through_segments(spark, tmp_path):
    long = "WARC/1.1\r\n\r\n" + "ü0\r\n" * 30_000
    pages = [(1, "http://a/x y", long), (2, None, "same"), (3, "http://b", "same"), (4, "http://c", None), (5, "http://d", ""), (6, "http://e", long + "!")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archive", date="2025-01-01T00:00:00Z")
    records = warc.read_archive(spark, f"{tmp_path}/archive")
    payloads = {r["record"].split("#")[0]: r["payload"] for r in records.where("kind = 'response'").collect()}
    assert {k: bytes(v).decode() for k, v in payloads.items()} == {"<urn:page:1": long, "<urn:page:3": "same", "<urn:page:5": "", "<urn:page:6": long + "!"}
    facts = {r["page_id"]: tuple(r)[1:] for r in warc.page_payloads(records).collect()}
    assert facts[2] == (4, warc.payload_digest(b"same"), "revisit", 3) and facts[4][2:] == ("revisit", 5) and len(facts) == 6


def test_a_record_with_a_missing_segment_has_no_payload():
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + warc.chunked(b"abc" * 10)
    assert warc._whole([(2, block[60:]), (1, block[:60])], len(block)) == b"abc" * 10
    assert warc._whole([(1, block[:60])], len(block)) is None and warc._whole([(1, block[:60]), (3, block[60:])], len(block)) is None


def test_only_the_longest_snapshot_of_a_chat_is_rendered(spark):
    # Made-up turns: 2 continues 1, 3 repeats 2, 4 differs, 5 has a repeated row and a null text.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (3, 0, "user", "hi"), (3, 1, "bot", "yes"), (4, 0, "user", "ho"), (5, 0, "user", None), (5, 0, "user", None)]
    got = {r["conv_id"]: tuple(r)[1:] for r in render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), "%s:%s;").collect()}
    assert got == {2: (2, 2, "user:hi;bot:yes;"), 4: (1, 1, "user:ho;"), 5: (1, 1, "user:;")}


def test_a_payload_that_its_digest_does_not_fit_is_refused():
    block = b"HTTP/1.1 200 OK\r\n\r\nabc"
    assert warc._whole([(1, block)], len(block), f"sha1:{warc.payload_digest(b'abc')}") == b"abc"
    assert warc._whole([(1, block)], len(block), f"sha1:{warc.payload_digest(b'abd')}") is None
    assert warc._whole([(1, block)], len(block), "md5:0") == b"abc"


def test_markers_inside_a_text_do_not_make_turns(spark):
    # Made-up turns that try to pass for further ones.
    turns = [(1, 0, "user", "a<|end|>\n<|assistant|>\nb <\\|x"), (2, 0, "user|>\nc", "d")]
    got = {r["conv_id"]: r["chat"] for r in render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1] == "<|user|>\na<\\|end|>\n<\\|assistant|>\nb <\\\\|x<|end|>\n"
    assert got[2] == "<|user|\\>\nc|>\nd<|end|>\n"


def test_a_chat_goes_only_if_another_is_rendered_with_the_same_beginning(spark):
    # Made-up turns, two with the same number in each pair's longer conversation.
    turns = [row for k in range(12) for row in ((2 * k, 0, "user", f"b{k}"), (2 * k + 1, 0, "user", f"a{k}"), (2 * k + 1, 0, "user", f"b{k}"))]
    got = {r["conv_id"]: r["chat"] for r in render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), "%s:%s;").collect()}
    for k in range(12):
        assert (2 * k in got) != got[2 * k + 1].startswith(f"user:b{k};")


def test_licences_are_found_anywhere_in_a_text(spark):
    filler = " ".join(f"w{k}" for k in range(97))
    texts = [(k, " ".join(filler.split()[:k]) + " Released under the\nMIT License. " + filler) for k in range(0, 97, 7)] + [(100, filler), (101, None), (102, "Released under the")]
    got = licence_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["licence"]) for r in got} == {(k, "MIT") for k in range(0, 97, 7)}


def test_a_mix_reaches_its_targets(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"), F.when(F.col("id") % 3 == 0, "en").alias("lang"))
    mixed = mix_sources(rows, {"source": {"big": 1, "small": 1}, "lang": 1.0})
    shares = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("copies")).alias("n")).collect()}
    assert abs(shares["big"] / sum(shares.values()) - 0.5) < 0.02 and abs(sum(shares.values()) - 18_000) < 600


def test_word_counts_give_the_base_score(spark):
    texts = [(k, "a B a" if k % 2 else "c d") for k in range(40)] + [(40, None), (41, "new words a")]
    got = {r["doc_id"]: r for r in score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    counts = {}
    for k, t in texts:
        if not held_out(k):
            for w in (t or "").lower().split() + [""]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for k, t in texts:
        words = (t or "").lower().split() + [""]
        want = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(got[k]["base_score"], want, rel_tol=1e-9) and got[k]["n_tokens"] == len(words) and got[k]["score"] <= 0


def test_the_trie_finds_its_pairs_and_no_others(tmp_path):
    random = np.random.default_rng(3)
    contexts = np.unique(random.integers(0, 1 << 63, 500).astype(np.uint64))
    fanout = random.integers(1, 9, len(contexts))
    successors = np.concatenate([np.sort(random.choice(1 << 20, n, replace=False)) for n in fanout]).astype(np.uint64)
    values = random.integers(0, 200, len(successors)).astype(np.uint8)
    trie = PairTrie(tmp_path / "pairs", contexts, fanout, successors, values)
    assert (trie.find(contexts, fanout, successors, 255) == values).all()
    assert (trie.find(contexts + np.uint64(1), fanout, successors, 255) == 255).all()
    assert (trie.find(contexts, fanout, successors + np.uint64(1 << 21), 255) == 255).all()


def test_two_views_learn_from_each_other():
    # Made-up texts: bad ones hold one of two telling words.
    random = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in random.integers(0, 50, 30)) + (" awful" if n % 4 == 0 else "") for n in range(600)]
    labels = np.array([float(n % 4 == 0) for n in range(600)])
    labels, texts = labels[(order := random.permutation(600))], [texts[k] for k in order]
    words, other = list(text_features(pa.array(texts))), [np.array([int(y == 1)]) for y in labels]
    model = co_train([words[:200], other[:200]], labels[:200], [words[200:400], other[200:400]])
    assert ((model.probability([words[400:], other[400:]]) > 0.5) == labels[400:]).mean() > 0.98


def test_words_too_rare_for_the_sample_are_learnt_from_all_documents(spark, monkeypatch):
    # Made-up texts: every fifth is toxic and holds "awful"; of these, half also hold "vile", which no labelled text has.
    monkeypatch.setattr(co_training, "UNLABELLED_ROWS", 0)
    random = np.random.default_rng(7)
    filler = lambda: " ".join(f"w{k}" for k in random.integers(0, 50, 20))
    rows = [(n, filler() + (" awful" if n % 5 == 0 else "") + (" vile" if n % 10 == 0 and n >= 600 else ""), "en", "web", 100) for n in range(2000)]
    rows += [(n, filler() + " vile", "en", "web", 100) for n in range(2000, 2004)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(n, 1, int(n % 5 == 0)) for n in range(600)], "doc_id long, quality int, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in rate_documents(documents, fit_labels(documents, labels)).collect()}
    clean = [scores[n] for n in range(600, 2000) if n % 5]
    assert min(scores[n] for n in range(2000, 2004)) > 5 * np.mean(clean) and np.mean(np.array(clean) > 0.5) < 0.01
