"""Site boilerplate next to near copies of a page."""

import corpus_pipeline
from stocksight.llm import lines

MENU = ["Home | Products | About us", "All rights reserved by this site"]


def site():
    """A made-up site: 100 pages of their own with a menu, and 12 near copies of one page, each with another line edited."""
    pages = [[MENU[0], *(f"page {k} tells of its subject number {k * 7 + j} here" for j in range(6)), MENU[1]] for k in range(100)]
    story = [f"line {j} of the story that many pages copy word by word" for j in range(11)]
    copies = [[f"edited by copy {c}" if j == c else line for j, line in enumerate(story)] for c in range(12)]
    return ["\n".join(p) for p in [*pages, *copies]]


def test_near_copies_keep_their_lines(spark):
    texts = site()
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in lines.strip_boilerplate(docs).collect()}
    assert all(found[i].lines_removed == 2 and MENU[0] not in found[i].text for i in range(100))
    assert all(found[i].text == texts[i] for i in range(100, 112))
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_boilerplate(spark, docs, ""), "").collect()
    assert any(r.text == texts[r.doc_id] for r in kept if r.doc_id >= 100)
