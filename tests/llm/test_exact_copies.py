"""Copies of whole texts against a plain grouping, over ranges that cut through groups."""

import hashlib
import re

import pytest

from stocksight.llm import exact_copies

#: Made-up texts: nulls, white space of all kinds, common openings, letters beyond ASCII.
TEXTS = [None, "", " \n ", " ", "a b", "a  b", "a\tb", "a b ", "é\x0bü", "é ü", "\xa0", "same opening " * 9 + "x", "same opening " * 9 + "y", "long " * 30_000]


def expected(rows):
    """(doc_id, keep_id, group_size, sha256) of each row, and the texts, each of which must be kept once."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        out += [(i, min(known, default=None), len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str), groups


@pytest.mark.parametrize("partitions", ["1", "8", "23"])
def test_equal_to_grouping(spark, partitions):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(60)] + [(100 + i, "hot text") for i in range(400)] + [(3, TEXTS[3]), (None, "hot text"), (None, "only here"), (None, "only here")]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, kept int, row string").repartition(5)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = exact_copies.exact_copies(docs)
        assert found.columns == ["doc_id", "text", "row", "keep_id", "group_size", "kept", "text_sha256"]
        found = found.collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want, groups = expected(rows)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == want
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_dropping_keeps_rows_whole(spark):
    docs = spark.createDataFrame([(2, "a  b", 1), (1, "a b", 2), (3, None, 3)], "doc_id long, text string, keep_id int")
    assert sorted(map(tuple, exact_copies.drop_exact_copies(docs).collect())) == [(1, "a b", 2), (3, None, 3)]
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0
