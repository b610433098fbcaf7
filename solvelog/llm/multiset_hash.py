"""Fingerprints of documents that can be added up: hashes of multisets of paragraphs.

Each paragraph has a wide vector, and a document's fingerprint is the sum of its paragraphs' vectors,
each place modulo a power of two. So the order of paragraphs doesn't matter, and a paragraph that
comes or goes is added or subtracted without reading the rest. A vector has two parts:

- 8 numbers of 32 bits from the paragraph's SHA-256. They tell different documents apart.
- 96 counters of 16 bits, three to a 48-bit number, which count the paragraph's runs of three words by
  their hashes. They show how alike two documents are: the correlation of their counters is near the
  share of runs in common, and near 0 for unrelated texts.

Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvelog.sources.tables import read_table

STRONG = 8
COUNTERS, PER_NUMBER = 32, 3
#: Documents that are put in order together.
BLOCK_ROWS = 4000
#: Percentiles of doc_id from which blocks are cut.
CUTS = 256


def _block(docs: DataFrame) -> Column:
    """A number for each doc_id that rises with it, so that blocks of about BLOCK_ROWS rows form
    whatever gaps the ids have."""
    low, high = F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    rows = docs.where("doc_id is not null").agg(F.count("*").alias("n"), low, high).first()
    if not rows.n:
        return F.lit(0)
    blocks = -(-rows.n // BLOCK_ROWS)
    cuts = min(CUTS, blocks)
    inner = docs.agg(F.percentile_approx("doc_id", [k / cuts for k in range(1, cuts)] or [0.5], 10_000).alias("at")).first()["at"]
    starts = sorted({rows.low, *(inner if cuts > 1 else [])})
    ends = [*starts[1:], rows.high + 1]
    each = -(-blocks // len(starts))
    bounds = F.array(*(F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in zip(starts, ends)))
    number = F.greatest(F.lit(1), F.size(F.filter(bounds, lambda cut: cut["start"] <= F.col("doc_id"))))
    cut = F.element_at(bounds, number)
    within = F.floor((F.col("doc_id") - cut["start"]) / (cut["end"] - cut["start"]) * each)
    return F.coalesce(number * each + F.least(within, F.lit(each - 1)), F.lit(0)).cast("long")


def with_following(docs: DataFrame) -> DataFrame:
    """docs(doc_id, text) -> (block, place, doc_id, text, following, guest): each document with the text
    of the next one by doc_id, the first one's after the last.

    Blocks are ordered apart from each other. The first document of the next block joins each as a
    guest, so that the block's last document finds its neighbour."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("block", _block(docs))
    firsts = docs.groupBy("block").agg(F.min("doc_id").alias("first"))  # one row per block
    order = Window.orderBy("block")
    before = F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy()))
    firsts = firsts.select(F.col("block").alias("of"), "first", before.alias("before"))
    match = (F.col("block") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first"))
    guests = docs.join(firsts, match).groupBy("before").agg(F.min(F.struct("doc_id", "text")).alias("row"))
    guests = guests.select("row.doc_id", "row.text", F.col("before").alias("block"), F.lit(True).alias("guest"))
    everyone = docs.withColumn("guest", F.lit(False)).unionByName(guests)
    in_order = Window.partitionBy("block").orderBy("guest", "doc_id", "text")
    return everyone.select(
        "block", F.row_number().over(in_order).alias("place"), "doc_id", "text",
        F.lead("text").over(in_order).alias("following"), "guest",
    )


def fingerprint(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """rows(*keys, text) -> (*keys, strong, counters) with keys naming each row. Sums of `strong` modulo
    2**32 and of `counters` (three 16-bit counters each) modulo 2**48 are the fingerprints of joined
    documents. Equal texts have equal fingerprints."""
    paragraphs = rows.select(*keys, F.explode(F.split(text, "\n")).alias("paragraph"))
    words = F.split("paragraph", r"[\x20\x09-\x0D]+")
    paragraphs = paragraphs.select(*keys, F.sha2("paragraph", 256).alias("digest"), words.alias("w"))
    runs = F.arrays_zip("w", F.slice("w", 2, F.size("w")), F.slice("w", 3, F.size("w")))
    each = paragraphs.select(*keys, "digest", F.posexplode(runs).alias("nth", "run"))
    hashed = F.xxhash64("run")
    each = each.select(
        *keys, "digest", "nth", F.pmod(hashed, F.lit(COUNTERS)).alias("number"),
        F.expr(f"shiftleft(1L, cast(16 * pmod(shiftright(xxhash64(run), 32), {PER_NUMBER}) as int))").alias("one"),
    )

    def part(k: int) -> Column:
        return F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("long")

    sums = each.groupBy(*keys).agg(
        *(F.sum(F.when(F.col("nth") == 0, part(k)).otherwise(0)).alias(f"s{k}") for k in range(STRONG)),
        *(F.sum(F.when(F.col("number") == k, F.col("one")).otherwise(0)).alias(f"c{k}") for k in range(COUNTERS)),
    )
    strong = F.array(*(F.col(f"s{k}").bitwiseAND((1 << 32) - 1) for k in range(STRONG)))
    counters = F.array(*(F.col(f"c{k}").bitwiseAND((1 << 48) - 1) for k in range(COUNTERS)))
    return sums.select(*keys, strong.alias("strong"), counters.alias("counters"))


def as_text(strong: Column, counters: Column) -> Column:
    """A fingerprint in hexadecimal digits."""

    def digits(numbers: Column, width: int) -> Column:
        return F.array_join(F.transform(numbers, lambda x: F.lpad(F.lower(F.hex(x)), width, "0")), "")

    return F.concat(digits(strong, 8), digits(counters, 12))


def likeness(a: Column, b: Column) -> Column:
    """How alike the documents of two fingerprints (strong, counters) are, from 0 to 1."""

    def spread(counters: Column) -> Column:
        places = F.sequence(F.lit(0), F.lit(COUNTERS * PER_NUMBER - 1))
        return F.transform(places, lambda k: F.call_function(
            "shiftright", F.element_at(counters, (F.floor(k / PER_NUMBER) + 1).cast("int")), (k % PER_NUMBER * 16).cast("int")
        ).bitwiseAND(0xFFFF).cast("double"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda x, y: x + y)

    def product(x: Column, y: Column) -> Column:
        return total(F.zip_with(x, y, lambda p, q: p * q)) - total(x) * total(y) / (COUNTERS * PER_NUMBER)

    x, y = spread(a["counters"]), spread(b["counters"])
    scale = F.sqrt(product(x, x) * product(y, y))
    correlation = F.when(scale > 0, product(x, y) / scale).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(correlation, F.lit(0.0)), F.lit(1.0)))


def compare_edited(docs: DataFrame) -> DataFrame:
    """docs(doc_id, text) -> for each document its fingerprint, that of an edited copy, and how alike it is
    to the copy and to the next document. The copy's last quarter is replaced by as much of the next
    document's beginning, by doc_id; the last document is followed by the first.

    A null text counts as empty. Rows without a doc_id come first; rows that share one are ordered by
    their texts, and all have a result. A single document follows itself.
    """
    rows = with_following(docs)
    length = F.char_length("text")
    cut = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - cut), F.substring("following", F.lit(1), cut))
    rows = rows.select("block", "place", "guest", "doc_id", length.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    sides = F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("text").alias("version")), F.struct(F.lit(1).alias("side"), F.col("edited").alias("version"))
    )).alias("both")
    digest = F.sha2("edited", 256).alias("edited_sha256")
    sides = rows.select("block", "place", "guest", "doc_id", "n_chars", digest, sides)
    keys = ["block", "place", "guest", "doc_id", "n_chars", "edited_sha256", "side"]
    sides = sides.where("both.version is not null").select(*keys[:-1], "both.side", "both.version")
    prints = fingerprint(sides, keys, "version").withColumn("print", F.struct("strong", "counters"))
    copy = F.lead("print").over(Window.partitionBy("block", "place").orderBy("side"))
    following = F.lead("print").over(Window.partitionBy("block", "side").orderBy("place"))
    found = prints.select(*keys, "print", copy.alias("copy"), following.alias("following")).where("side = 0 and not guest")
    return found.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("print.strong"), F.col("print.counters")).alias("fingerprint"),
        as_text(F.col("copy.strong"), F.col("copy.counters")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("copy")).alias("near_edited"),
        likeness(F.col("print"), F.col("following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return compare_edited(read_table(spark, data_dir, "documents").select("doc_id", "text"))
