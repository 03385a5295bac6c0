"""Score documents by an n-gram model with stupid backoff, counted over the same corpus.

Documents are dealt into blocks. Each block sends its distinct n-grams, as
sorted arrays of hashes with counts, to the count tables, which are
partitioned by hash; each table adds them up and answers with the corpus
counts in the same order. The block joins the answers to its n-grams and sums
the log scores per document. So a frequent word costs one entry per block, not
one row per use, and no table is ever held by one task.

Longer n-grams are only asked for once the shorter ones are counted: one that is
to count as known must be made up of known ones.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.llm.blocks import ASKED, answered, answers, ask, deal
from stocksight.llm.text import SPACED, mix, ngram_hashes, slices, word_hashes

#: Words of the longest n-gram.
ORDER = 3
#: Factor for each step back to a shorter n-gram, and uses from which an n-gram of several words counts as known.
BACKOFF, KNOWN_USES = 0.4, 2
#: Key under which the tables count all words.
_ALL = np.uint64(0x5851F42D4C000000)
#: Bits of an n-gram's hash beyond those that count the corpus's bytes, so that less than one n-gram in a million is taken for another.
SPARE_BITS = 20


def _grams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For 1 to ``order`` words, the hash of the n-gram that ends at each word (``_ALL`` where the text has too few before it), and each text's first word."""
    found, firsts, seen = [[np.empty(0, np.uint64)] for _ in range(order)], [np.zeros(1, np.int64)], 0
    for _, data, offsets in slices(texts):
        own, first = word_hashes(data, offsets, SPACED)
        place = np.arange(len(own)) - np.repeat(first[:-1], np.diff(first))
        found[0].append(mix(own))
        for n in range(2, order + 1):
            grams = np.full(len(own), _ALL)
            grams[n - 1 :] = ngram_hashes(own, n)
            grams[place < n - 1] = _ALL
            found[n - 1].append(grams)
        firsts.append(first[1:] + seen)
        seen += len(own)
    return [np.concatenate(x) for x in found], np.concatenate(firsts)


def _questions(grams: list[np.ndarray], uses: list[np.ndarray]) -> np.ndarray:
    """The n-grams to count next, one for each word (``_ALL`` where there is none).

    They are one word longer than those counted so far, whose counts are ``uses``.
    """
    if not uses:
        return grams[0]
    known = uses[-1] >= KNOWN_USES
    return np.where(known & np.append(False, known[:-1])[: len(known)], grams[len(uses)], _ALL)


def _learn(grams: list[np.ndarray], uses: list[np.ndarray], totals: np.ndarray) -> float:
    """Add to ``uses`` what the tables answered to ``_questions``; returns the count of all words."""
    asked = _questions(grams, uses)
    keys = np.unique(np.append(asked, _ALL))
    uses.append(np.where(asked == _ALL, 0, totals[np.searchsorted(keys, asked)].astype(np.float64)))
    return float(totals[np.searchsorted(keys, _ALL)])


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Log score of each of ``docs`` (doc_id, text): doc_id, ``n_words``, ``log_score`` and ``mean_log_score``.

    A word scores count(n-gram) / count(n-gram without the word) for the
    ``order`` words that end with it, or as many as the text has, if the corpus
    holds them at least twice; otherwise 0.4 times its score after one word
    less. A single word scores count(word) / all words. ``log_score`` sums the
    base-10 logarithms, ``mean_log_score`` divides by the words.

    Words are separated by white space, with A-Z lower-cased. Null texts and
    texts without words have 0 words, log score 0 and a null mean. Repeated
    rows count and are scored each. Other columns are ignored.
    """
    dealt, bits, size = deal(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    told_apart = np.uint64((1 << 64) - (1 << max(0, 64 - max(40, size.bit_length() + SPARE_BITS))))
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("n_words long, log_score double, mean_log_score double").fields])

    def counted(own: pa.Table, told: pa.Table | None, length: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, float]:
        """A block's n-grams up to ``length`` words, how often the corpus holds those counted so far, its texts' first words, and all words."""
        grams, first = _grams(own.column("text").combine_chunks(), length)
        grams = [g & told_apart for g in grams]
        uses: list[np.ndarray] = []
        words = 0.0
        for turn in sorted(set(told.column("turn").to_pylist())) if told is not None else ():
            words = _learn(grams, uses, answered(told.filter(pc.equal(told.column("turn"), turn))))
        return grams, uses, first, words

    def questions(own: pa.Table, told: pa.Table | None, length: int) -> pa.Table:
        grams, uses, _, _ = counted(own, told, length)
        asked = _questions(grams, uses)
        keys, counts = np.unique(asked[asked != _ALL], return_counts=True)
        at = np.searchsorted(keys, _ALL)
        return ask(own.column("block")[0].as_py(), np.insert(keys, at, _ALL), np.insert(counts, at, len(grams[0])).astype(np.uint64), bits)

    def first_questions(own: pa.Table) -> pa.Table:
        return questions(own, None, 1)

    told = [answers(dealt.groupBy("block").applyInArrow(first_questions, ASKED), np.add).withColumn("turn", F.lit(1))]

    def questions_of(length: int):
        def more_questions(own: pa.Table, told: pa.Table) -> pa.Table:
            return questions(own, told, length)

        return more_questions

    for length in range(2, order + 1):
        so_far = reduce(DataFrame.union, told)
        asked = dealt.groupBy("block").cogroup(so_far.groupBy("block")).applyInArrow(questions_of(length), ASKED)
        told.append(answers(asked, np.add).withColumn("turn", F.lit(length)))

    def score(own: pa.Table, told: pa.Table) -> pa.Table:
        grams, uses, first, words = counted(own, told, order)
        chance = uses[0] / max(words, 1.0)
        for shorter, known, longer in zip(uses, uses[1:], grams[1:], strict=False):
            before = np.append(1.0, shorter)[: len(shorter)]
            chance = np.where(longer == _ALL, chance, np.where(known >= KNOWN_USES, known / np.maximum(before, 1.0), BACKOFF * chance))
        logs = np.log10(chance)
        sums = np.append(0.0, np.cumsum(logs))
        counts = np.diff(first)
        total = np.where(counts > 0, sums[first[1:]] - sums[first[:-1]], 0.0)
        return pa.Table.from_arrays([own.column("doc_id"), pa.array(counts), pa.array(total), pa.array(total / np.maximum(counts, 1), mask=counts == 0)], names=schema.names)

    return dealt.groupBy("block").cogroup(reduce(DataFrame.union, told).groupBy("block")).applyInArrow(score, schema)
