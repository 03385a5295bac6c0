"""The filter audit against filters that are applied one after another."""

import random
import re
from itertools import permutations

from stocksight.llm import filter_audit


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": earlier,
    }


def made_up(pick, copy_of):
    if copy_of and pick.random() < 0.4:
        return pick.choice(copy_of)
    words = [f"wörd{pick.randrange(900 if pick.random() < 0.9 else 3)}" for _ in range(pick.choice([0, 1, 199, 200, 260]))]
    if words and pick.random() < 0.3:
        words = words[:2] * (len(words) // 2)
    text = pick.choice([" ", "\n", "\t "]).join(words)
    text = text.upper() if pick.random() < 0.2 else text
    return pick.choice([text, text, text + " 5 %", None])


def test_equal_to_filters_in_turn(spark):
    pick = random.Random(3)
    docs = []
    for i in range(250):
        docs.append((i, made_up(pick, [d[1] for d in docs]), pick.choice(["en", "de", None, ""]), 1))
    docs += [docs[7], docs[7], docs[0], (None, docs[0][1], "en", 1), (None, "nowhere else", "fr", 1), (None, "nowhere else", "fr", 1)]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1, None]), "x") for i in range(0, 250, 2)]
    labels += [(4, 1, 1, "x"), labels[3], (None, 1, 1, "x")]
    first = {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    rows = []
    for i, text, lang, _ in docs:
        low = first.get(text or "")
        failed = fails(text or "", low is not None and (i is None or i > low))
        own = [x for x in labels if i is not None and x[0] == i]
        rows.append((lang or "", failed, any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)))
    want = {}
    for part in {r[0] for r in rows}:
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1][f]]
                all_failing = sum(r[1][f] for r in rows if r[0] == part)
                only = sum(r[1][f] and sum(r[1].values()) == 1 for r in rows if r[0] == part)
                left = [r for r in left if not r[1][f]]
                shares[f] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), all_failing - len(gone), only, sum(r[2] for r in gone), sum(r[3] for r in gone), f]
        for key, values in want.items():
            if key[0] == part:
                values[-1] = shares[values[-1]]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, failed int").repartition(4)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part string")
    found = filter_audit.audit_filters(filter_audit.failed_filters(docs, labels)).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == want
    assert len(found) == len(want)
    assert filter_audit.audit_filters(filter_audit.failed_filters(docs.limit(0), labels.limit(0))).count() == 0


def test_shares_of_a_known_game():
    """Two gloves on the left, one on the right: a pair removes 6 documents."""
    removals = [6 * (members & 3 > 0 and members >> 2) for members in range(8)]
    assert filter_audit.shapley_values(removals) == [1, 1, 4]
