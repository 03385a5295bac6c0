"""Corpus operators against brute force, round trips and held-out labels, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stocksight.llm import blocks, decontaminate, fingerprints, graph, language_model, lines, near_duplicates, packing, passages, quality, secrets, substrings
from stocksight.llm.queries import vocabulary_ranks

SCHEMA = "doc_id long, text string, source string, removed int, lines int, quality_score string"
ODD = [None, "", " \n ", "one", "a b c d", "word " * 3000, "é ü\n\nß" * 9]


def table(spark, texts, first=0):
    """Rows with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, f"s{i % 2}", 1, 2, "x") for i, t in enumerate(texts, first)], SCHEMA)


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice("the of red quick brown fox river stone under light") + str(pick.randrange(40)) for _ in range(words))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_reach_the_smallest_id(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, 40), (100, 90), (90, 95), (7, 7)]
    found = dict(graph.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 5 for i in range(10, 41)}, 95: 90, 100: 90}
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    texts = list(ODD)
    for base in range(6):
        own = prose(base, 80).split()
        for copy in range(12):
            pick = random.Random(100 * base + copy)
            texts.append(" ".join(w if pick.random() > 0.015 * (copy % 5) else "new" for w in own))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in root:
        for i, x in enumerate(sets):
            for j in range(i):
                if x and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs.union(docs.limit(3))).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    kept = near_duplicates.remove_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_benchmark_passages_are_found_and_removed(spark):
    item = prose(1, 14)
    texts = [*ODD, f"before {item.upper()} after", f"x {' '.join(item.split()[:9])} y", "so Short, item here", prose(2)]
    bench = spark.createDataFrame([(7, item), (10, "short item"), (9, None), (8, ""), (None, "one")], "item_id long, text string")
    docs = table(spark, texts)
    got = {r.doc_id: r for r in decontaminate.leak_report(docs, bench).collect()}
    n = len(ODD)
    assert [got[n + k].n_hit for k in range(4)] == [14, 0, 2, 0]
    assert got[n].items == ["7"] and got[n + 2].items == ["10"] and got[3].n_hit == 1 and got[3].items == []
    assert got[0].n_words == 0 and got[0].items_sha256 == hashlib.sha256(b"").hexdigest()
    cut = {r.doc_id: r.text for r in decontaminate.remove_leaks(docs, bench, whole=False).collect()}
    assert cut[n] == "before  after" and cut[n + 3] == texts[n + 3] and cut[0] is None
    assert decontaminate.remove_leaks(docs, bench).count() == len(texts) - 3
    assert decontaminate.remove_leaks(docs, bench.limit(0)).count() == len(texts)


@pytest.mark.parametrize("block_bytes", [1 << 22, 1500])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, block_bytes):
    """Also with the texts dealt over many blocks, hash tables and buckets."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", block_bytes)
    pick = random.Random(2)
    base = ["".join(pick.choice("abcé \n\0") for _ in range(pick.randrange(400))) for _ in range(20)]
    texts = [*ODD, "ab" * 100, "ab" * 40, "a" * 300, "a" * 60]
    for _ in range(60):
        parts = [(pick.choice(base), pick.randrange(300), pick.randrange(20, 120)) for _ in range(pick.randrange(5))]
        texts.append("".join(t[a : a + n] for t, a, n in parts))
    first, raw = {}, [(t or "").encode() for t in texts]
    for i, b in enumerate(raw):
        for k in range(len(b) - 49):
            first.setdefault(b[k : k + 50], i)
    got = {r.doc_id: r.kept for r in substrings.remove_repeated_bytes(table(spark, texts)).collect()}
    for i, b in enumerate(raw):
        gone = {x for k in range(len(b) - 49) if first[b[k : k + 50]] < i for x in range(k, k + 50)}
        assert got[i] == bytes(x for k, x in enumerate(b) if k not in gone), i


def test_boilerplate_lines_go_and_others_stay(spark):
    texts = [f"Menu \nbody {i}\n\nfooter {i % 2}" for i in range(40)] + [None, ""]
    got = {r.doc_id: r for r in lines.strip_boilerplate(table(spark, texts), ratio=0.3).collect()}
    assert got[3].text == "body 3\n" and (got[3].lines, got[3].lines_removed) == (4, 2)
    assert got[40].text is None and got[41].text == ""


def test_copies_of_a_page_leave_one_whole_document(spark, tmp_path):
    page = "\n".join(prose(k, 12) for k in range(900, 910))
    texts = [page] * 12 + [f"Menu\n{prose(i, 40)}" for i in range(100)]
    rows = [(i, t, "site", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("tokens"))
    whole = packing.pack_documents(spark.createDataFrame([(0, page), (12, texts[12][5:])], "doc_id long, text string"), vocabulary_ranks())
    got = {r.doc_id: r.tokens for r in packed.collect()}
    assert sorted(got) == [0, *range(12, 112)]
    assert all(got[r.doc_id] == r.length for r in whole.collect())


def test_repeated_passages_keep_the_first(spark):
    line = prose(5, 20)
    texts = [None, "", f"a\n{line}\nb", f"{line.upper()}\nc", f"d\n  {line}", "short\nshort"]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs.union(docs)).collect()}
    assert [got[i].text for i in range(6)] == [None, "", texts[2], "c", "d\n", "short\nshort"]
    assert [texts[4][x.start : x.end] for x in got[4].removed] == [f"  {line}"]


def test_repeated_passages_in_short_lines_and_within_lines(spark):
    verse = "\n".join(prose(k, 4) for k in range(50, 65))
    said = ". ".join(prose(k, 7) for k in range(70, 80)) + "."
    texts = [f"Title\n{verse}\nend", f"Other\n{verse}\nlast", f"One begins. {said} One ends.\nx", f"Two begins. {said} Two ends.\ny", "so it goes. " * 20]
    got = {r.doc_id: r for r in passages.drop_repeated_passages(table(spark, texts)).collect()}
    assert [got[i].text for i in range(4)] == [texts[0], "Other\nlast", texts[2], "Two begins. Two ends.\ny"]
    assert [texts[1][x.start : x.end] for x in got[1].removed] == [verse]
    assert [texts[3][x.start : x.end] for x in got[3].removed] == [said]
    assert got[4].text.split() == "so it goes.".split() * 4


def test_packing_round_trip(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [*ODD, "a  b\n\n c  d", "it's <|endoftext|> x", *(prose(i, 20 * i) for i in range(30))]
    rows = packing.pack_documents(table(spark, texts), vocabulary_ranks()).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids)
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length, strict=True)] == own.ids_crc32.tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 1024 and own.offset.tolist() == [0, *own.length.cumsum()[:-1]]


def test_bin_completion_beats_best_fit():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # best fit needs four bins of ten, three hold all
    assert len(packing.complete_bins(lengths, 10, 1000)) == 3
    assert sorted(x for b in packing.complete_bins(lengths, 10, 1000) for x in b) == sorted(lengths)
    assert packing.complete_bins([], 10, 5) == []


def test_classifier_on_held_out_rows(spark):
    texts = [prose(i) if i % 2 else re.sub(" ", "!! ", prose(i).upper()) for i in range(400)]
    docs = table(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).withColumn("held", quality.held_out(F.col("doc_id")))
    rows = scored.filter("held and doc_id < 400").collect()
    assert len(rows) > 40 and all((r.quality_score > 0.5) == bool(r.doc_id % 2) for r in rows)
    assert scored.filter("quality_score BETWEEN 0 AND 1").count() == len(texts) + len(ODD)
    assert quality.keep_quality(docs, labels.limit(0)).columns == docs.columns


def test_fingerprints_locate_edits():
    text = "\n".join(prose(i, 30) for i in range(20))
    edited = text.replace(prose(10, 30), "something else")
    a, b, c = (fingerprints.fingerprints(pa.array([x])) for x in (text, edited, prose(99)))
    assert fingerprints.likeness(a, a)[0] == 1 and 0.8 < fingerprints.likeness(a, b)[0] < 1 and fingerprints.likeness(a, c)[0] < 0.05
    assert 1 <= len(fingerprints.changed_sections(a[0].as_py(), b[0].as_py())) <= 3
    odd = fingerprints.fingerprints(pa.array([*ODD, "word", "word "])).to_pylist()
    assert len(set(odd)) == len(odd) - 1  # null and empty are alike


def test_secrets_keep_known_forms_and_add_random_ones(spark):
    # Credentials here are made up for the test.
    pick = random.Random(3)
    key = "".join(pick.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(48))
    texts = [None, "", "🎉 Password = 'hunter22' and AKIA" + "A1" * 9, f"see {key} there", "token: token=abcdefgh", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1"]
    got = [r.spans for r in secrets.secret_report(table(spark, texts)).orderBy("doc_id").collect()]
    assert got[:3] == ["", "", "assign:2:22,access:28:50"] and got[4] == "assign:0:21"
    assert got[3] == "random:4:52" and got[5] == "hex:0:41"


def test_secrets_are_found_behind_their_names(spark):
    # Credentials here are made up for the test.
    pick = random.Random(4)
    key = "".join(pick.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(40))
    short = key[:18]
    texts = [f"AWS_SECRET_ACCESS_KEY={key}", f"export GITHUB_PAT={key}\nX=1", f"A={key}==", f"KEY: {key}", f"see {short}== there", f"see A={short} there"]
    got = [r.spans for r in secrets.secret_report(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["random:22:62", "random:18:58", "random:2:44", "random:5:45", "random:4:24", ""]


def test_language_model_prefers_seen_pairs(spark):
    texts = ["red fox runs"] * 5 + ["runs fox red", None, ""]
    got = {r.doc_id: r for r in language_model.score_documents(table(spark, texts), order=2).collect()}
    assert abs(got[0].log_score - np.log10(6 / 18 * 5 / 6 * 5 / 6)) < 1e-9
    assert abs(got[5].log_score - np.log10(6 / 18 * 0.4 * 6 / 18 * 0.4 * 6 / 18)) < 1e-9
    assert got[6].n_words == 0 and got[6].mean_log_score is None


def test_language_model_uses_longer_context(spark):
    texts = ["red fox runs"] * 5 + ["runs fox red", "a fox runs off", "one"]
    got = {r.doc_id: r.log_score for r in language_model.score_documents(table(spark, texts)).collect()}
    assert abs(got[0] - np.log10(6 / 23 * 5 / 6 * 5 / 5)) < 1e-9
    assert abs(got[6] - np.log10(1 / 23 * 0.4 * 7 / 23 * 0.4 * 6 / 7 * 0.4 * 0.4 * 1 / 23)) < 1e-9
    assert abs(got[7] - np.log10(1 / 23)) < 1e-9


def test_empty_tables(spark):
    docs = table(spark, [])
    assert near_duplicates.remove_near_duplicates(docs).count() == 0
    assert substrings.repeated_bytes_report(docs).count() == 0
    assert packing.pack_documents(docs, vocabulary_ranks()).count() == 0
    assert lines.strip_boilerplate(docs).count() == passages.drop_repeated_passages(docs).count() == 0
    assert language_model.score_documents(docs).count() == secrets.secret_report(docs).count() == 0


def test_blocks_link_visitors_to_components(spark):
    words = [f"w{k}" for k in range(40)]
    texts = {1: words, 2: words[:36], 3: words[:20] + ["x"] * 20, 4: words[:38], 5: []}
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()], "doc_id long, text string")
    visits = spark.createDataFrame([(4, 7), (3, 7), (5, 7), (4, 8)], "doc_id long, block long")
    members = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 7, 3), (5, 7, 5), (3, 8, 3), (1, 9, 1)], "doc_id long, block long, component long")
    links = near_duplicates.confirm_blocks(visits, members, table, 5, 75).collect()
    assert sorted(map(tuple, links)) == [(3, 3), (4, 1)]
