r"""Find secrets in documents with Spark functions only.

Known forms (assignments, access keys, hexadecimal strings) are matched by
pattern. Other strings are candidates when they are long and mix letters with
digits. Each candidate's encoding is inferred from its characters, and a
battery of tests asks whether it could be drawn at random from that alphabet:
a chi-squared test of uniform symbols, a runs test and a serial-correlation
test. Ordinary strings fail; the share of random ones wrongly ruled out is
held down by a false-discovery procedure among strings of similar length,
because short strings give the tests less to go by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.session import checkpoint_dir

#: Kind, pattern, and the group that must have so many characters. The kinds' order settles ties.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: 20 characters or more, with "=" only as padding at the end: in NAME=value the value stands apart from its name.
CANDIDATE = r"(?=[A-Za-z0-9+/_=-]{20})[A-Za-z0-9+/_-]+(?:=+(?![A-Za-z0-9+/_=-]))?"
#: Encodings from the narrowest: the pattern of a whole string, and the alphabet in order of value.
ENCODINGS = (
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("HEX", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", "^[A-Za-z0-9+/]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "^[A-Za-z0-9_-]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
#: Expected share of truly random strings among those ruled out.
FALSE_DISCOVERIES = 0.05
_SPANS = "array<struct<start:int,end:int,text:string>>"


def _matches(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Places and texts of all matches whose ``group`` has ``least`` characters or more.

    The texts between the matches give the places: Spark returns matches without them.
    """
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(F.slice(between, F.lit(1), F.size(between) - 1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def place(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.length(x["text"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["text"].alias("text"))
        return F.struct(end.alias("at"), F.when(F.length(x["part"]) >= least, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, place, lambda done: done["spans"])).otherwise(F.array().cast(_SPANS))


def _tail(z: Column) -> Column:
    """Probability that a standard normal value is above ``z`` (within 0.0002)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def _cube_root_normal(x: Column, freedom: Column) -> Column:
    """A chi-squared value as a standard normal one, by the cube-root approximation."""
    spread = 2 / (9 * freedom)
    return (F.pow(x / freedom, F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)


def randomness(token: Column) -> Column:
    """Struct of the inferred ``encoding``, a ``length`` class, and ``p``: how likely random symbols look this uneven.

    Null for strings that fit no encoding. Padding is left out.
    """
    encoding = F.coalesce(*(F.when(token.rlike(pattern), F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet"))) for name, pattern, alphabet in ENCODINGS))
    body = F.rtrim(token, F.lit("="))
    size, n = F.length(encoding["alphabet"]).cast("double"), F.length(body).cast("double")
    symbols = F.regexp_extract_all(body, F.lit("."), F.lit(0))
    values = F.transform(symbols, lambda c: (F.instr(encoding["alphabet"], c) - (size + 1) / 2).cast("double"))
    squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0)))
    pairs = F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), F.slice(values, F.lit(2), F.size(values) - 1), lambda x, y: F.struct(((x > 0) != (y > 0)).cast("double").alias("turn"), (x * y).alias("product")))
    turns = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x["turn"])
    products = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x["product"])
    uneven = F.greatest(F.lit(0.0), _cube_root_normal(size / n * squares - n, size - 1))
    runs = (2 * turns - (n - 1)) / F.sqrt(n - 1)
    serial = 12 * products / ((size * size - 1) * F.sqrt(n - 1))
    p = _tail(_cube_root_normal(uneven * uneven + runs * runs + serial * serial, F.lit(3.0)))
    return F.when(encoding.isNotNull() & (n > 2), F.struct(encoding["name"].alias("encoding"), F.floor(F.log2(n) * 2).cast("int").alias("length"), p.alias("p")))


def _ranked(spans: Column, rank: int) -> Column:
    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end")))


def _count(kind: str) -> Column:
    return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_secrets(docs: DataFrame, share: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets in ``docs`` (doc_id, text): one row per input row with ``known`` and ``random`` spans.

    ``known`` holds kind, ``start`` and ``end`` (characters, end exclusive) of
    the matches of ``KNOWN``, by start and then by kind. ``random`` holds those
    of other strings that pass the randomness tests and touch no known span.

    Null and empty texts have no spans. Repeated rows are searched each on
    their own. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.col("text")
    kinds = [_ranked(_matches(text, pattern, group, least), k) for k, (_, pattern, group, least) in enumerate(KNOWN)]
    mixed = F.filter(_matches(text, CANDIDATE, 0, 20), lambda x: x["text"].rlike("[0-9]") & x["text"].rlike("[A-Za-z]"))
    tested = F.transform("mixed", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), randomness(x["text"]).alias("test")))
    scanned = docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text")).select("doc_id", F.array_sort(F.concat(*kinds)).alias("known"), mixed.alias("mixed"))
    scanned = scanned.withColumn("free", F.filter(tested, lambda x: x["test"].isNotNull() & ~F.exists("known", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))).drop("mixed").checkpoint()

    # Step-up procedure per encoding and length class, on p-values rounded up to a tenth of a power of two.
    step = F.ceil(F.log2(F.greatest("p", F.lit(1e-300))) * 10)
    levels = scanned.select(F.explode("free").alias("x")).select("x.test.*").groupBy("encoding", "length", step.alias("level")).count()
    sizes = levels.groupBy("encoding", "length").agg(F.sum("count").alias("size"), F.sort_array(F.collect_list(F.struct("level", "count"))).alias("levels"))
    below = F.aggregate(
        "levels",
        F.struct(F.lit(0).cast("long").alias("seen"), F.lit(-100000).cast("long").alias("cut")),
        lambda done, x: F.struct(
            (done["seen"] + x["count"]).alias("seen"),
            F.when(F.pow(F.lit(2.0), x["level"] / 10) <= share * (done["seen"] + x["count"]) / F.col("size"), x["level"]).otherwise(done["cut"]).alias("cut"),
        ),
        lambda done: done["cut"],
    )
    # One row: a cut for each encoding and length class, a few dozen at most.
    cuts = sizes.select(F.concat_ws(":", "encoding", "length").alias("class"), below.alias("cut")).agg(F.map_from_entries(F.collect_list(F.struct("class", "cut"))).alias("cuts"))
    passed = F.filter("free", lambda x: F.ceil(F.log2(F.greatest(x["test"]["p"], F.lit(1e-300))) * 10) > F.coalesce(F.element_at("cuts", F.concat_ws(":", x["test"]["encoding"], x["test"]["length"])), F.lit(-100000)))
    names = F.array(*(F.lit(name) for name, *_ in KNOWN))
    return scanned.crossJoin(F.broadcast(cuts)).select(
        "doc_id",
        F.transform("known", lambda x: F.struct(names[x["rank"]].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("known"),
        F.transform(passed, lambda x: F.struct(F.lit("random").alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("random"),
    )


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """``find_secrets`` as one flat row per document: counts by known kind, and spans written as ``kind:start:end``."""
    found = find_secrets(docs)
    every = F.array_sort(F.concat("known", "random"), lambda x, y: x["start"] - y["start"])
    return found.select("doc_id", *(_count(name) for name, *_ in KNOWN), F.sha2(_written(F.col("known")), 256).alias("base_sha256"), _written(every).alias("spans"))
