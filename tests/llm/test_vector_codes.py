"""Vector codes against a plain version of Lloyd's rounds in Python's whole numbers."""

import hashlib
import math
import random

from stocksight.llm import vector_codes


def plain(rows, parts, entries, rounds):
    """(vec_id, code, error) of the rows kept, and the codebooks."""
    kept = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = -(-max((len(v) for _, v in kept), default=0) // parts)
    cut = [[[math.floor(256 * x) for x in (v + [0.0] * (parts * width))[k * width : (k + 1) * width]] for k in range(parts)] for _, v in kept]
    smallest = {}
    for k, (i, v) in enumerate(kept):
        if i is not None and (i not in smallest or v < kept[smallest[i]][1]):
            smallest[i] = k
    books = [[list(cut[smallest[i]][k]) for i in sorted(smallest)[:entries]] for k in range(parts)]

    def near(part, book):
        far = [sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)) for entry in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for k, book in enumerate(books):
            held = [[] for _ in book]
            for row in cut:
                held[near(row[k], book)[0]].append(row[k])
            for e, members in enumerate(held):
                if members:
                    book[e] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = [[near(row[k], books[k]) for k in range(parts)] for row in cut]
    return sorted(((i, "".join(f"{e:02x}" for e, _ in f), sum(d for _, d in f)) for (i, _), f in zip(kept, found, strict=True)), key=str), books


def compare(spark, rows, parts, entries, rounds):
    table = spark.createDataFrame([(i, v, None, 1) for i, v in rows], "vec_id long, embedding array<double>, label int, code int").repartition(3)
    codes, books = vector_codes.encode_vectors(table, parts, entries, rounds)
    want, plain_books = plain(rows, parts, entries, rounds)
    assert sorted(((r.vec_id, r.code, r.error) for r in codes.collect()), key=str) == want
    assert books.tolist() == plain_books
    return codes, books


def test_equal_to_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "SALT_ROWS", 50)
    pick = random.Random(1)
    rows = [(i, [pick.gauss(k % 3, 0.4) for k in range(12)]) for i in range(300)]
    rows += [(1000 + i, [0.25] * 12) for i in range(150)]  # one vector on a third of all rows
    rows += [(5, rows[5][1]), (6, [0.5] * 12), (None, [1.0] * 12), (400, None), (401, [math.nan] * 12), (402, [math.inf] * 12), (403, [None] * 12), (404, []), (405, [1.0])]
    for rounds in (0, 1, 3):
        compare(spark, rows, 4, 9, rounds)
    compare(spark, rows[:3], 5, 64, 2)


def test_codes_stand_for_near_vectors(spark):
    rows = [(i, [i % 4 / 4, i % 3 / 4]) for i in range(48)]
    codes, books = compare(spark, rows, 2, 12, 2)
    assert all(r.error == 0 for r in codes.collect())
    assert {r.vec_id: r.vector for r in vector_codes.decode_vectors(codes, books).collect()} == dict(rows)


def test_report(spark):
    rows = [(1, [0.5] * 16, None), (2, [0.5] * 15 + [0.25], None), (3, [-0.5] * 16, 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vector_codes.compression_report(table).collect()
    assert {r.vec_id: r.label_error for r in found} == {1: 0, 2: 0, 3: 0}
    values = [x for k in range(16) for x in (128, 64 if k == 15 else 128, -128)]
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()}
    assert vector_codes.compression_report(table.limit(0)).count() == 0
