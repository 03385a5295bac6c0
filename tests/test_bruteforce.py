"""Queries without reference SQL, checked against plain-Python versions on rows built here or on the sample tables."""

import datetime as dt
import json
import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from stocksight.operators import retrieval
from stocksight.streaming import decode, monitoring


def _panel_counts(actions):
    """The panel's counters, stepped through action by action."""
    alerts, counts = [], {}
    for _, _, action, alert_id, severity in sorted(set(actions), key=lambda a: (a[1], a[0])):
        if action == "add":
            alerts.append([alert_id, severity, False])
            counts[severity] = counts.get(severity, 0) + 1
        for alert in alerts:
            if not alert[2] and (action == "acknowledge_all" or (action == "acknowledge" and alert[0] == alert_id)):
                alert[2] = True
                counts[alert[1]] -= 1
    return counts


def test_open_alert_counts_match_the_panel(spark):
    base = dt.datetime(2026, 1, 1)
    rng = np.random.default_rng(1)
    actions = []
    for i in range(400):  # made-up actions, some for alerts that are added later or never
        kind = ["add", "acknowledge", "acknowledge_all"][int(rng.choice(3, p=[0.55, 0.44, 0.01]))]
        severity = ["critical", "warning", "info"][int(rng.integers(0, 3))] if kind == "add" else None
        alert_id = None if kind == "acknowledge_all" else f"a{int(rng.integers(0, 250))}"
        actions.append((i, base + dt.timedelta(minutes=int(i // 3)), kind, alert_id, severity))
    actions += actions[:30]
    log = spark.createDataFrame([(*a, "alert") for a in actions], "log_id long, occurred_at timestamp, action string, alert_id string, severity string, kind string")
    got = {r.severity: r.unacknowledged for r in monitoring.open_alert_counts(log.repartition(4)).collect()}
    assert got == _panel_counts(actions)
    assert min(got.values()) >= 0


def test_chunks_reassemble_whole_texts(spark):
    # Made-up texts for the test, including an empty one, a missing one and non-ASCII characters.
    texts = [(1, "ab" * 700), (2, ""), (3, None), (4, "é" * 463), (5, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    chunks = retrieval.chunk_documents(docs, size=512, overlap=50).toPandas()
    for doc_id, text in texts:
        part = chunks[chunks.doc_id == doc_id].sort_values("chunk_index")
        if not text:
            assert part.empty
            continue
        rebuilt = "".join(c if i == 0 else c[50:] for i, c in enumerate(part["chunk"])) if len(part) > 1 else part["chunk"].iloc[0]
        assert rebuilt == text
        assert list(part["start"]) == [i * 462 for i in range(len(part))]


def test_nearest_vectors_across_blocks_with_many_copies(spark):
    """Made-up vectors, a third of them copies of one, against all pairs in double precision."""
    pick = np.random.default_rng(4)
    v = pick.normal(size=(900, 16)).astype(np.float32)
    v[::3] = v[0]
    v[7] = 0
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<float>")
    found = {}
    for r in retrieval.retrieve_top_k(rows, block_rows=200).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    x = v.astype(float)
    with np.errstate(invalid="ignore"):
        near = np.round((x @ x.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1)), 12)
    want = {i: [j for j in np.lexsort((np.arange(900), -near[i])) if j not in (i, 7)][:5] for i in range(900) if i != 7}
    assert found == want


def test_nearest_vectors_need_one_task_per_large_block():
    """Blocks of thousands of vectors are compared at once, so that vectors are copied to few tasks."""
    ids = np.arange(5000)
    v = np.random.default_rng(5).normal(size=(5000, 8)).astype(np.float32)
    rows = pa.table({"vid": ids, "v": list(v)})
    found = retrieval.nearest_in_block(rows, rows, 1)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit.astype(float) @ unit.T
    np.fill_diagonal(near, -1)
    assert found["query_id"].to_pylist() == ids.tolist()
    assert found["vec_id"].to_pylist() == near.argmax(axis=1).tolist()
