"""Remove site boilerplate: lines that stand on a large share of a host's pages.

Copies of a page say nothing about the site's layout, so they count as one page:
each page is reduced to the digests of its lines, and equal ones are merged
before lines are counted. Otherwise a page with many copies would look like
boilerplate as a whole and be lost. The same holds for near copies, which show
in that nearly all of their lines look like boilerplate. A host's boilerplate
list is short by construction (at most lines per page divided by the ratio) and
goes back to the host's pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.llm.graph import small
from stocksight.session import checkpoint_dir

#: Share of a host's pages above which a line is boilerplate, and the pages that must hold it at least.
RATIO, PAGES = 0.02, 10
#: Percent of a page's lines from which frequent lines make it a near copy of others.
ALIKE = 75


def line_digest(line: str) -> int:
    """Signed 64-bit digest of a line without the white space around it; 0 for a blank line."""
    line = line.strip()
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63) if line else 0


def boilerplate_lines(docs: DataFrame, ratio: float = RATIO, pages: int = PAGES, host: str = "source") -> DataFrame:
    """Lines on more than ``ratio`` of a host's pages, and on ``pages`` of them at least: host, line (digest), pages, host_pages.

    Pages that hold the same lines are copies and count as one page. So do pages of which ``ALIKE`` percent of the
    lines are frequent, if they share the smallest digest among these.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for site, text in zip(batch.column("host").to_pylist(), batch.column("text").to_pylist(), strict=True):
                held = np.array(sorted({line_digest(line) for line in (text or "").split("\n")} - {0}), np.int64)
                found[site, xxhash.xxh3_64_intdigest(held.tobytes()) - (1 << 63)] = held
            sites, bodies = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(sites, pa.string()), pa.array(bodies, pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], names=["host", "body", "lines"])

    sites = docs.select(F.col(host).cast("string").alias("host"), F.col("text").cast("string").alias("text")).filter("host is not null")
    bodies = sites.mapInArrow(run, "host string, body long, lines array<long>").groupBy("host", "body").agg(F.first("lines").alias("lines")).checkpoint()
    # The row without a line counts the host's pages. Lines on few pages go before they meet it.
    counts = bodies.select("host", F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line")).groupBy("host", "line").agg(F.count("*").alias("pages"))
    counts = counts.filter((F.col("pages") >= pages) | F.col("line").isNull()).checkpoint()
    totals = counts.filter("line is null").select("host", F.col("pages").alias("host_pages"))
    frequent = counts.filter("line is not null").join(totals, "host").filter(F.col("pages") > ratio * F.col("host_pages"))

    # Count again, near copies as one page.
    known = small(frequent.select("host", "line", "host_pages").checkpoint())
    uses = bodies.select("host", "body", F.size("lines").alias("held"), F.explode("lines").alias("line")).join(known, ["host", "line"])
    bodies = uses.groupBy("host", "body", "held", "host_pages").agg(F.collect_list("line").alias("lines"))
    page = F.when(100 * F.size("lines") >= ALIKE * F.col("held"), F.array_min("lines")).otherwise(F.col("body"))
    counts = bodies.select("host", "host_pages", page.alias("page"), F.explode("lines").alias("line")).distinct()
    counts = counts.groupBy("host", "line", "host_pages").agg(F.count("*").alias("pages"))
    return counts.filter((F.col("pages") >= pages) & (F.col("pages") > ratio * F.col("host_pages"))).select("host", "line", "pages", "host_pages")


def strip_boilerplate(docs: DataFrame, ratio: float = RATIO, pages: int = PAGES, host: str = "source") -> DataFrame:
    """``docs`` with their site's boilerplate lines removed from ``text``, and columns ``lines`` and ``lines_removed``.

    Lines are compared without the white space around them. Blank lines stay.
    All rows stay, also those whose lines all go; their text is then empty.
    Null texts stay null, with no lines. Rows without a host keep all lines.
    Copies and near copies of a page count as one page. Columns ``lines`` and
    ``lines_removed`` that were there before are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("lines", "lines_removed").withColumn("text", F.col("text").cast("string"))
    lists = boilerplate_lines(docs, ratio, pages, host).groupBy(F.col("host").alias("_host")).agg(F.collect_list("line").alias("_drop")).checkpoint()
    names = docs.columns
    schema = T.StructType([*docs.schema.fields, *T._parse_datatype_string("lines long, lines_removed long").fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = batch.column("text").to_pylist(), [], []
            for k, drop in enumerate(batch.column("_drop")):
                lines = texts[k].split("\n") if texts[k] is not None else []
                left = lines
                if lines and drop.is_valid:
                    gone = set(drop.as_py())
                    left = [line for line in lines if line_digest(line) not in gone]
                    texts[k] = "\n".join(left)
                counts.append(len(lines))
                removed.append(len(lines) - len(left))
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=schema.names)

    joined = docs.join(small(lists, F.size("_drop")), F.col(host).cast("string") == F.col("_host"), "left").drop("_host")
    return joined.mapInArrow(run, schema)
