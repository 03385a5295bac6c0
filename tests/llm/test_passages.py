"""Repeated passages against a plain version that steps through lines and sentences."""

import random
import re

import numpy as np
import pyarrow as pa

from stocksight.llm import blocks, passages
from stocksight.llm.text import slices

WORDS = 4


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words_of(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", lower(text)))


def plain(text):
    """{(words, start, end)} of a text's passages."""
    out, pieces, at = set(), [], 0
    for line in text.split("\n"):
        if len(words_of(line)) >= WORDS:
            out.add((words_of(line), at, at + len(line)))
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", line))
        start = 0
        for k, word in enumerate(words):
            last = k == len(words) - 1
            if last or word[0][-1] in ".!?;:,":
                end = len(line) if last else word.end()
                pieces.append((words_of(line[start:end]), at + start, at + end))
                start = end + 1
        at += len(line) + 1
    for a in range(len(pieces)):
        for b in range(a, len(pieces)):
            run = sum((p[0] for p in pieces[a : b + 1]), ())
            # Shortest from a on, or shortest up to b.
            if len(run) >= WORDS and (len(run) - len(pieces[b][0]) < WORDS or len(run) - len(pieces[a][0]) < WORDS):
                out.add((run, pieces[a][1], pieces[b][2]))
    return out


def made_up(pick, size=40):
    return "".join(pick.choice(["Red", "fox", "é", "runs.", "Über,", "x;"]) + pick.choice([" ", " ", "  ", "\n", "\t", " \n"]) for _ in range(pick.randrange(size)))


def test_passages_equal_stepping_through():
    pick = random.Random(4)
    texts = ["", "\n\n", "one", *(made_up(pick) for _ in range(120))]
    column = pa.array(texts)
    row, key, start, end = passages._block_passages(column, WORDS)
    of = {}
    for k, text in enumerate(texts):
        want = {(a, b): run for run, a, b in plain(text)}
        own = np.flatnonzero(row == k)
        assert sorted((int(start[i]), int(end[i])) for i in own) == sorted(want)
        for i in own:
            assert of.setdefault(int(key[i]), want[start[i], end[i]]) == want[start[i], end[i]]
    assert len(set(of.values())) == len(of)
    assert sum(1 for _ in slices(column)) == 1


def test_removal_equals_a_plain_scan(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 300)
    pick = random.Random(9)
    texts = [made_up(pick) for _ in range(40)]
    texts += [pick.choice(texts) + made_up(pick, 9) for _ in range(40)] + [None, ""]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = passages.drop_repeated_passages(spark.createDataFrame([*rows, rows[3], (None, texts[0])], "doc_id long, text string"), WORDS).collect()
    first = {}
    for i, text in rows:
        for run, start, end in plain(text or ""):
            first[run] = min(first.get(run, (i, start, end)), (i, start, end))
    want = {}
    for i, text in rows:
        gone = [(a, b) for run, a, b in plain(text or "") if first[run][0] < i or a >= first[run][2]]
        want[i] = passages.merged(text or "", gone)
    assert len(found) == len(rows) + 2
    for r in found:
        assert [tuple(x) for x in r.removed] == (want[r.doc_id] if r.doc_id is not None else [])
    assert sum(map(len, want.values())) > 30
