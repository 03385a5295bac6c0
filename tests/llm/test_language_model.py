"""Language-model scores against plain counting, over several blocks and lengths of n-grams."""

import math
import random
from collections import Counter

import pytest

from stocksight.llm import blocks, language_model


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_equal_plain_counting(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 400)
    monkeypatch.setattr(blocks, "TABLE_BLOCKS", 1)
    pick = random.Random(order)
    texts = [" ".join(pick.choice("Aa b c d é f".split()) for _ in range(pick.randrange(12))) for _ in range(150)] + [None, " \n"]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += rows[:5]
    split = {i: (t or "").replace("A", "a").split() for i, t in rows}
    uses = Counter()
    for i, _ in rows:
        for n in range(1, order + 1):
            uses.update(tuple(split[i][k : k + n]) for k in range(len(split[i]) - n + 1))
    total = sum(len(split[i]) for i, _ in rows)

    def chance(gram):
        if len(gram) == 1:
            return uses[gram] / total
        return uses[gram] / uses[gram[:-1]] if uses[gram] >= 2 else 0.4 * chance(gram[1:])

    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), order).collect()
    assert len(found) == len(rows)
    for r in found:
        words = split[r.doc_id]
        want = sum(math.log10(chance(tuple(words[max(0, k - order + 1) : k + 1]))) for k in range(len(words)))
        assert r.n_words == len(words) and abs(r.log_score - want) < 1e-9
