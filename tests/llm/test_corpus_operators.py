"""The corpus operators against brute force, exact round trips and held-out accuracy, with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import textwrap
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedmart.llm import byte_bpe, imatch, language, licenses, likelihood, packing, personal_data, queries, search, simhash, url_filter
from feedmart.llm.components import components


def _texts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_gives_the_ids_of_another_tokenizer_and_decodes_them(odd_docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = _tokenizer("byte_bpe_multi_50k.tiktoken")
    other = tiktoken.Encoding("other", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = odd_docs.select("text", byte_bpe.encode(F.col("text"), path).alias("bpe")).select("text", "bpe.*").collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == other.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
    spans = byte_bpe.token_spans("a \U0001f600", path)
    assert [s[0] for s in spans] == other.encode_ordinary("a \U0001f600") and spans[-1][2] == 3


def test_packing_keeps_every_token_once_and_fills_sequences(odd_docs, no_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = _tokenizer("byte_bpe_50k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    pieces = packing.sequences(odd_docs, path, capacity=64).collect()
    by_doc = Counter()
    for r in pieces:
        assert len(r.ids) == 4 * r.length <= 256
        by_doc[r.doc_id] += r.length
    want = Counter()
    for r in odd_docs.collect():
        want[r.doc_id] += len(whole.encode(r.text or "", add_special_tokens=False).ids) + 1
    assert by_doc == want
    for s in {r.sequence_id for r in pieces}:
        own = sorted((r.offset, r.length) for r in pieces if r.sequence_id == s)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert packing.sequences(no_docs, path).count() == 0


def test_packed_ids_are_those_of_the_tokenizer_file():
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    encode, r = packing.encoder(_tokenizer("byte_bpe_50k.json")), random.Random(3)
    parts = [" ", "  ", "a", "Zb", "é", "\n", "\t", "'s", " 12", "\0", ".", "\u200b", "日本", "\U0001f600", "<|endoftext|>", "\xa0", "_", "\u0301"]
    for text in ["", " " * 2_000_000, *("".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(3_000))]:
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_the_pipeline_runs_from_documents_to_sequences(spark, sf01, scratch):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").limit(150)
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept <= {r.doc_id for r in docs.select("doc_id").collect()} and len(kept) > 100
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    with pytest.raises(ValueError, match="no language was learned"):
        corpus_pipeline.in_a_language(spark, unlabelled, scratch)
    assert corpus_pipeline.in_a_language(spark, unlabelled.limit(0), scratch).count() == 0


def test_best_two_fit_needs_hardly_more_sequences_than_tokens_ask_for():
    lengths = np.random.default_rng(1).integers(1, 900, 5_000)
    sequence, _ = packing.best_two_fit(lengths, 1_000)
    assert np.bincount(sequence, lengths).max() <= 1_000
    assert len(set(sequence)) <= math.ceil(lengths.sum() / 1_000) * 1.02
    with pytest.raises(ValueError, match="1 to 10"):
        packing.best_two_fit(np.array([11]), 10)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_fingerprints_within_the_bit_distance_end_in_one_group(spark, monkeypatch, max_bits):
    r = random.Random(max_bits)
    seeds = [r.getrandbits(64) for _ in range(30)]
    prints = sorted({s ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 3))) for s in seeds for _ in range(12)})
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fp long")
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= max_bits:
                parent[root(b)] = root(a)
    want = Counter(Counter(root(p) for p in prints).values())
    for crowd in (64, 1):  # a crowd of two takes the other way to the same groups
        monkeypatch.setattr(simhash, "CROWD", crowd)
        root_of = {x.node: x.root for x in components(simhash.links(df, max_bits)).collect()}
        signed = [int(np.uint64(p).view(np.int64)) for p in prints]
        assert Counter(Counter(root_of.get(p, p) for p in signed).values()) == want


def test_one_row_of_each_near_duplicate_group_stays(odd_docs, no_docs):
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(set(texts)) == 8 and "no id" in texts  # three texts without words are alike
    assert simhash.without_near_duplicates(no_docs).count() == 0


def test_languages_of_unseen_texts_are_told(spark, odd_docs, no_docs, sf01):
    docs = queries.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id").filter("held_out")
    assert docs.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    filters = language.learn(odd_docs)
    named = {r.text: r for r in language._named(odd_docs, filters).collect()}
    assert named[None]["_language"].lang_pred == named["123 456 !!"]["_language"].lang_pred == "und"
    assert named["a"]["_language"].lang_pred == "en"
    assert language.learn(no_docs).predict(["some text"]) == [("und", 0.0)]


def test_copies_of_a_text_teach_a_language_nothing_more(spark):
    r = random.Random(7)
    texts = [" ".join("".join(r.choices("abcdefghijklmnop", k=6)) for _ in range(40)) for _ in range(20)]
    once, often = (language.learn(_texts(spark, texts + texts[:1] * copies).withColumn("lang", F.lit("xx"))) for copies in (0, 300))
    assert np.array_equal(once.slots, often.slots)


def test_every_labelled_text_counts_for_the_usual_share(spark):
    # Made up for the test: 900 texts of known words, then 1,100 that are known by half
    known, strange = "abab baba " * 20, "cdfg hjkl " * 20
    filters = language.LanguageFilter({"xx": np.unique(language.ngrams([known])[0])})
    texts = [known + "a" * (k % 30) + "b" * (k // 30) for k in range(900)] + [known + strange + "a" * (k % 30) + "b" * (k // 30) for k in range(1100)]
    shares = sorted(round(s, 4) for s in filters.shares(texts))
    usual = language.usual_shares(_texts(spark, texts).withColumn("lang", F.lit("xx")), filters)
    assert usual == {"xx": pytest.approx((shares[999] + shares[1000]) / 2)}


def test_texts_in_unlearned_languages_go_and_clean_ones_stay(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: other languages, another script and random letters
    foreign = ["Ala ma kota i psa, a kot ma mleko w misce; dzień dobry państwu, jak się macie?", "Привет, как дела? Сегодня хорошая погода. " * 5,
               "Hyvää huomenta, tänään on kaunis päivä ja aurinko paistaa", "xqzj wvkq zzxq the qqxz jjkw " * 5, "日本語の文章です。今日はいい天気", "12 34", None]
    short = ["Hello", "The cat sat on the mat.", "Das ist gut."]
    more = spark.createDataFrame([(-k, t, None) for k, t in enumerate(foreign + short, 1)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.in_a_language(spark, docs.unionByName(more), sf01).select("doc_id").collect()}
    assert {k for k in kept if k < 0} == {-8, -9, -10}
    assert len(kept) - 3 >= 0.999 * docs.count()


def test_licences_are_found_in_order_and_once(spark, odd_docs):
    s = licenses.SENTENCES
    full = "My code.\n\n" + "\n".join(s[k] for k in ("mit-grant", "mit-copies", "mit-as-is", "mit-liability"))
    texts = [full, "Foo\n" + s["apache-notice"] + "\nbar", s["bsd-grant"] + " " + s["bsd-source"] + " " + s["bsd-binary"], "MIT or Apache?", None]
    found = [(r.doc_id, r.license) for r in licenses.licences(_texts(spark, texts)).orderBy("doc_id").collect()]
    assert found == [(0, "MIT"), (1, "Apache-2.0"), (2, "BSD-2-Clause")]
    assert licenses.licences(odd_docs).count() == 0


def test_wrapped_licence_sentences_are_found_after_lines_without_a_stop(spark):
    s = licenses.SENTENCES
    comment = lambda *parts: "/*\n" + "\n *\n".join(textwrap.fill(p, 60, initial_indent=" * ", subsequent_indent=" * ") for p in parts) + "\n */\nint main() {}"
    mit = [s[k] for k in ("mit-grant", "mit-copies", "mit-as-is", "mit-liability")]
    texts = [comment("Copyright (c) 2020 Jo Doe", *mit), comment("Copyright (c) 2020 Jo Doe", s["isc-grant"]),
             comment("Foo", s["bsd-grant"], s["bsd-source"], s["bsd-binary"]), "Foo\n" + s["mit-title"] + "\nCopyright (c) 2020 Jo Doe\n" + mit[0],
             "Not " + s["mit-title"] + "\nnor this"]
    found = [(r.doc_id, r.license) for r in licenses.licences(_texts(spark, texts)).orderBy("doc_id").collect()]
    assert found == [(0, "MIT"), (1, "ISC"), (2, "BSD-2-Clause"), (3, "MIT"), (3, "MIT")]


def test_licences_with_free_parts_tags_and_notices_are_found(spark):
    s = licenses.SENTENCES
    bsd = "\n".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    names = "3. Neither the name of the Society for Invented Software, Inc\n   nor the names of its contributors may be used to endorse or promote products\nderived from this software without specific prior written permission."
    lgpl = "This library is free software; " + " ".join(s[k] for k in ("lgpl-redistribute", "lgpl21-version")) + " It comes " + s["gpl-hope"]
    texts = [f"{bsd}\n{names}", f"{bsd}\n{s['bsd-advertising']}\nThis product includes software developed by Jo Doe and friends.\n{names}", lgpl,
             "                                 Apache License\n                           Version 2.0, January 2004\n\n1. Definitions.\n" + s["apache-license"] + "\n\n" + s["apache-licensor"],
             "// SPDX-License-Identifier: GPL-2.0-or-later\n#include <x.h>", "Apache-2.0 or MIT\nMIT\n", "Neither the name of " + "word " * 30 + "nor the names of its contributors"]
    found = [(r.doc_id, r.license) for r in licenses.licences(_texts(spark, texts)).orderBy("doc_id").collect()]
    assert found == [(0, "BSD-3-Clause"), (1, "BSD-4-Clause"), (2, "LGPL-2.1-or-later"), (3, "Apache-2.0"), (4, "GPL-2.0-or-later")]


def test_licence_scan_takes_linear_time_for_stops(spark):
    s = licenses.SENTENCES
    texts = ["." * 2_000_000 + " " + s["mpl-title"], "?;.:!" * 200_000, "\n \n" * 200_000]
    start = time.monotonic()
    assert [(r.doc_id, r.license) for r in licenses.licences(_texts(spark, texts)).collect()] == [(0, "MPL-2.0")]
    assert time.monotonic() - start < 60


def test_many_wider_spans_take_linear_time():
    text = "write to jo (at) example (dot) com, " * 40_000  # made-up address
    start = time.monotonic()
    spans = personal_data.find_spans(text)
    assert len(spans) == 40_000 and time.monotonic() - start < 30
    assert all(a[2] <= b[0] for a, b in zip(spans, spans[1:]))


def test_search_finds_the_brute_force_best(spark, odd_docs, no_docs):
    r = random.Random(4)
    texts = [" ".join(r.choices("a b c d e f g h i j".split(), range(1, 11), k=r.randint(0, 60))) for _ in range(300)]
    docs = _texts(spark, texts)
    counts = [Counter(t.split()) for t in texts]
    holds, mean = Counter(w for c in counts for w in c), sum(c.total() for c in counts) / len(counts)
    found = search.best_matches(docs, docs.filter("doc_id < 20"), k=5).collect()
    for q in range(20):
        weights = {w: n * math.log(1 + (300 - holds[w] + 0.5) / (holds[w] + 0.5)) for w, n in counts[q].items()}
        scores = sorted((sum(weights.get(w, 0) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w, n in c.items()) for c in counts), reverse=True)
        assert [x.score for x in sorted(found, key=lambda x: x.rank) if x.query_id == q] == pytest.approx([s for s in scores[:5] if s > 0], abs=2e-3)
    assert search.best_matches(odd_docs, odd_docs, k=3).filter("query_id = 3").count() == 2  # the row "a" and its repeat
    assert search.best_matches(no_docs, no_docs).count() == 0


def test_search_returns_only_the_best_of_all_its_shards():
    r = np.random.default_rng(5)
    held = [np.sort(r.choice(40, 12, replace=False)) for _ in range(600)]
    docs = pa.table({"doc_id": range(600), "length": [12] * 600, "terms": [t.astype("<u8").tobytes() for t in held], "times": [np.ones(12, "<i4").tobytes()] * 600})
    queries = pa.table({"doc_id": range(30), "asked": held[:30], "weights": [np.log(2.0 + t) for t in held[:30]]})
    found = []
    for shard in (600, 50):
        best = search.Best(queries, 7)
        for at in range(0, 600, shard):
            best.add(docs.slice(at, shard), 12.0)
        found.append(pa.Table.from_batches(best.rows()))
    assert found[0].num_rows == 30 * 7 and found[0] == found[1]


def test_equal_long_texts_have_equal_scores_in_every_shard(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 40)
    r = random.Random(6)
    words = [f"w{k}" for k in range(3000)]
    long = r.choices(words, range(1, 3001), k=20_000)
    texts = [" ".join(r.sample(long, len(long))) for _ in range(30)] + [" ".join(r.choices(words, k=r.randint(1, 400))) for _ in range(170)]
    found = search.best_matches(_texts(spark, texts), _texts(spark, texts[:1]), k=5).orderBy("rank").collect()
    counts = [Counter(t.split()) for t in texts]
    holds, mean = Counter(w for c in counts for w in c), sum(c.total() for c in counts) / len(counts)
    score = math.fsum(n * math.log(1 + (200 - holds[w] + 0.5) / (holds[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * 20_000 / mean)) for w, n in counts[0].items())
    assert [x.doc_id for x in found] == [0, 1, 2, 3, 4]
    assert [x.score for x in found] == pytest.approx([score] * 5, abs=1.1e-3, rel=0)


def test_personal_data_is_found_and_masked(spark, odd_docs, no_docs):
    # Made up for the test; the card number is a published test number
    text = "mail jo@ex.org, host 10.0.0.1 not 300.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    spans = [(personal_data.KINDS[s[1]], text[s[0]:s[2]]) for s in personal_data.find_spans(text) if s[3]]
    assert spans == [("email", "jo@ex.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    clean = personal_data.without_personal_data(_texts(spark, [text, None, "nothing here"])).orderBy("doc_id").collect()
    assert clean[0].text == "mail [email], host [ip] not 300.1.1.1, card [card], call [phone]."
    assert [r.text for r in clean[1:]] == [None, "nothing here"]
    assert sorted(map(str, personal_data.without_personal_data(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))
    assert personal_data.without_personal_data(no_docs).count() == 0


def test_other_spellings_are_candidates_in_texts_without_digits():
    # Made up for the test
    for kind, span in ((0, "jo (AT) example (DOT) com"), (0, "jo [At] example.org"), (1, "fe:ab:cd:ef:fa:ce:be:ad")):
        assert [(s[1], s[0], s[2]) for s in personal_data.find_spans(f"so: {span} it is")] == [(kind, 4, 4 + len(span))]


def test_labelers_that_agree_are_believed():
    votes = np.array([[1, 1, 1], [1, 1, -1], [-1, -1, 1], [-1, -1, -1]])
    true = personal_data.probabilities(votes, np.array([50.0, 45.0, 45.0, 50.0]))
    assert true[0] > 0.9 and true[1] > 0.9 and true[2] < 0.1 and true[3] < 0.1


def test_urls_are_judged_by_rules_and_then_by_the_models(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "bad.com", "/x/"), url_filter.Rule("block", "net", "/")]
    urls = [f"http://Good{k}.com/news/{k}" for k in range(200)] + [f"http://casino{k}.net/win/{k}?u=http://a.com/" for k in range(200)]
    urls += ["https://sub.bad.com/x/1", "http://good7.org/news/5", "http://casino7.org/win/5", None, "no scheme", "http://a.com"]
    rows = {r.page_id: r for r in url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert len(rows) == len(urls)
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("good0.com", "/news/0", "com/", "allow")
    assert (rows[200].path, rows[200].verdict, rows[400].rule, rows[400].verdict) == ("/win/0", "block", "bad.com/x/", "block")
    assert (rows[401].rule, rows[401].verdict, rows[402].verdict) == (None, "allow", "block")
    assert [(rows[k].host, rows[k].path, rows[k].rule) for k in (403, 404, 405)] == [("", "", None), ("", "", None), ("a.com", "", None)]


def test_the_models_read_whole_urls(spark):
    rules = [url_filter.Rule("allow", "com", ""), url_filter.Rule("block", "net", "")]
    urls = [f"http://a{k}.{end}/go?to={word}" for k in range(200) for end, word in (("com", "news"), ("net", "casino"))]
    urls += ["http://a.org/go?to=news", "http://a.org/go?to=casino", "a/go?to=news", "a/go?to=casino"]
    rows = url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).filter("page_id >= 400")
    assert [(r.path, r.verdict) for r in rows.orderBy("page_id").collect()] == [("/go", "allow"), ("/go", "block"), ("", "allow"), ("", "block")]


def test_lattice_sums_over_all_ways_to_cut_a_word():
    scores = {b"": -3.0, b" ": -4.0, b" a": -1.5, b"a": -3.0, b"b": -2.5, b"ab": -2.0, b"aba": -2.2}
    r = random.Random(5)
    words = ["".join(r.choice("ab") for _ in range(r.randint(1, 12))).encode() for _ in range(100)]

    def brute(word):
        ways = [1.0]
        for end in range(1, len(word) + 1):
            ways.append(sum(ways[k] * math.exp(scores[word[k:end]]) for k in range(end) if word[k:end] in scores))
        return math.log(ways[-1])

    assert likelihood.Lattice(scores).score([*words, b""]) == pytest.approx([*(brute(b" " + w) for w in words), -3.0], abs=1e-5)


def test_every_row_gets_a_likelihood(odd_docs, no_docs):
    rows = likelihood.scored(odd_docs.withColumn("held_out", F.lit(False)), _tokenizer("byte_bpe_50k.tiktoken")).collect()
    assert len(rows) == odd_docs.count() and all(r.score < 0 and r.n_known == r.n_tokens for r in rows)
    assert likelihood.scored(no_docs.withColumn("held_out", F.lit(False)), _tokenizer("byte_bpe_50k.tiktoken")).count() == 0


def test_each_row_meets_the_next_one_and_equal_texts_have_equal_signatures(spark, odd_docs):
    docs = _texts(spark, [f"text {k}" for k in range(50)]).repartition(7)
    assert {r.doc_id: r.next_text for r in imatch.with_next(docs, parts=6).collect()} == {k: f"text {(k + 1) % 50}" for k in range(50)}
    terms = imatch.lexicon(odd_docs)
    assert imatch.signature("b a a", terms) == imatch.signature("A b", terms)
    assert imatch.likeness(imatch.signature("", terms), imatch.signature("zz", terms)) == 0
    assert imatch.with_next(odd_docs.select("doc_id", "text")).count() == odd_docs.count()


def test_different_texts_without_lexicon_terms_have_different_signatures():
    assert len({imatch.signature(f"word{k}", {}) for k in range(5000)}) == 5000


def test_pipeline_keeps_clean_documents_and_their_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns and 0.8 * docs.count() <= after.count() <= docs.count(), name
        docs = after
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).select("doc_id").distinct().count() == docs.count()


def test_digests_of_decoded_documents_are_those_of_the_texts(spark, odd):
    texts = [r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    found = queries.encoded_documents(spark, odd).collect()
    assert sorted(r.decoded_sha256 for r in found) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in texts)
