"""The digest index against a dictionary of texts, over several batches and after a repeated one."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from feedmart.llm.exact_dedup import DigestIndex


def _digest(text):
    return hashlib.sha256((text or "").encode()).digest()


def _expected(rows, earlier=()):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        group, known = groups[text or ""], (text or "") in earlier
        keep = None if known else max((i for i in group if i is not None), default=None)
        out.append((doc_id, _digest(text), keep, len(group), not known and doc_id == keep))
    return sorted(out, key=repr)


def test_every_row_learns_which_copy_stays(odd_docs, no_docs, scratch):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    answers = DigestIndex(odd_docs.sparkSession, f"{scratch}/index", buckets=4).add(odd_docs, "first")
    assert sorted(((a.doc_id, bytes(a.digest), a.keep_id, a.group_size, a.kept) for a in answers.collect()), key=repr) == _expected(rows)
    assert DigestIndex(odd_docs.sparkSession, f"{scratch}/other", buckets=4).add(no_docs, "none").count() == 0


def test_later_batches_meet_the_stored_index(spark, scratch):
    path = f"{scratch}/it's an index"
    first, second = [(1, "a"), (2, "b"), (3, "a"), (4, None)], [(5, "b"), (6, "c"), (7, "c"), (8, ""), (9, "C")]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    DigestIndex(spark, path, buckets=4).add(frame(first), "1")
    index = DigestIndex(spark, path, buckets=4)  # as another run would open it
    for _ in range(2):  # the second time as after a failure
        answers = index.add(frame(second), "2")
        got = sorted(((a.doc_id, bytes(a.digest), a.keep_id, a.group_size, a.kept) for a in answers.collect()), key=repr)
        assert got == _expected(second, earlier={"a", "b", ""})
        assert sorted((e.doc_id, e.copies, e.batch) for e in index.entries().collect()) == [(2, 1, "1"), (3, 2, "1"), (4, 1, "1"), (7, 2, "2"), (9, 1, "2")]


def test_new_documents_keep_their_columns_and_come_once(odd_docs, scratch):
    index = DigestIndex(odd_docs.sparkSession, f"{scratch}/index", buckets=4)
    new = index.new_documents(odd_docs, "first")
    assert new.columns == odd_docs.columns
    texts = [r.text or "" for r in new.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {r.text or "" for r in odd_docs.collect()}
    assert index.new_documents(odd_docs, "second").count() == 0


def test_the_index_is_joined_without_a_shuffle(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", buckets=4)
    docs = spark.createDataFrame([(k, str(k)) for k in range(50)], "doc_id long, text string")
    index.add(docs, "1")
    joined = docs.selectExpr("unhex(sha2(text, 256)) AS digest").join(index.entries().select("digest").hint("merge"), "digest", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and plan.count("Exchange") == 1
