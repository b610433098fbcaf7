"""Mix documents so that each source gets its share of the words.

Words are summed by source. Each source's weight gives it a target; its target over its size is the
rate at which its documents repeat. A document comes floor(rate) times, and once more if the hash
of its id falls under the rate's fraction. A source with few or very long documents would miss its
target by chance, so the threshold is the fraction moved by the little it takes to meet the target,
apart for long and for short documents. Equal seeds give equal mixes. Everything but one row per source stays
spread over the cluster, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvelog.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: Words to take, as a multiple of all words there are.
SHARE = 1.5
#: A source's words are taken at most this many times.
MOST_REPEATS = 2.0
CELLS = 4096
#: A document that holds more than this part of its source's words counts as long.
LONG_PART = 1 / 64


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space. Null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """docs with its words (size), their magnitude, and the cell that its hash falls into."""
    size = word_count(F.col("text"))
    cell = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "_mix.size"), F.lit(CELLS))
    sized = docs.withColumn("_mix", F.struct(size.alias("size"), F.ceil(F.log2(size + 1)).alias("magnitude")))
    return sized.withColumn("_mix", F.col("_mix").withField("cell", cell))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """sizes(source, source_size) -> the same with target. Weights go to the sources in order of
    their names, over and over, missing name last. No target is over `most` times its source's size;
    what is cut off goes to the others by weight."""
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str) -> Column:
        return F.coalesce(F.sum(name).over(by_limit), F.lit(0.0))

    # Words per unit of weight, if exactly the sources that are full earlier get their limit.
    left = F.sum("source_size").over(everything) * share - before("limit")
    level = left / (F.sum("weight").over(everything) - before("weight"))
    ranked = sizes.withColumn("weight", weight).withColumn("limit", limit)
    ranked = ranked.withColumn("full_at", F.col("limit") / F.col("weight")).withColumn("level", level)
    right = F.min_by("level", F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(everything)
    level = F.coalesce(right, F.max("full_at").over(everything))
    target = F.least(F.col("limit"), F.col("weight") * level)
    return ranked.select("source", "source_size", target.alias("target"))


def repeat_counts(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """docs(doc_id, source, text, ...) with size, source_size, target and copies.

    Documents without a source form a source of their own. Null or empty texts have no words and
    come floor(rate) times at least. Rows with the same id, source and size share their fate. An
    empty table gives an empty result.
    """
    sized = _sized(docs, seed)
    cells = sized.groupBy("source", "_mix.magnitude", "_mix.cell").agg(F.sum("_mix.size").alias("words"))
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    targets = source_targets(sizes, weights, share, most).withColumn("rate", rate)
    targets = targets.withColumn("whole", F.floor(F.col("rate") + 1e-9))
    targets = targets.withColumn("fraction", (F.col("rate") - F.col("whole")) * CELLS)
    targets = targets.withColumn("long_from", F.log2(F.col("source_size") * LONG_PART + 2))

    named = targets.withColumnRenamed("source", "of")
    nothing = sizes.select("source", F.lit(0).alias("magnitude"), F.lit(-1).alias("cell"), F.lit(0).alias("words"))
    known = cells.union(nothing).join(named, F.col("source").eqNullSafe(F.col("of")))
    is_long = F.col("magnitude") > F.col("long_from")
    by_cell = known.groupBy("source", "cell").agg(
        F.sum(F.when(is_long, 0).otherwise(F.col("words"))).alias("short"),
        F.sum(F.when(is_long, F.col("words")).otherwise(0)).alias("long"),
        F.first(F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted"),
        F.first("fraction").alias("fraction"),
    )
    of_source = Window.partitionBy("source")
    up_to = of_source.orderBy("cell")
    # The threshold for long documents nearest to the fraction that leaves what the short ones can fill.
    left = F.col("wanted") - F.sum("long").over(up_to)
    beyond = F.greatest(left - F.sum("short").over(of_source), -left, F.lit(0.0))
    under = F.col("cell") + 1
    off = F.abs(under - F.col("fraction"))
    tried = by_cell.withColumn("try", F.struct(beyond, off, under.alias("under"), left.alias("left")))
    tried = tried.withColumn("long_plan", F.min("try").over(of_source))
    off = F.abs(F.col("long_plan.left") - F.sum("short").over(up_to))
    tried = tried.select("source", "long_plan", F.struct(off.alias("off"), under.alias("under")).alias("short_plan"))
    best = tried.groupBy(F.col("source").alias("by")).agg(
        F.first("long_plan.under").alias("long_under"), F.min("short_plan").getField("under").alias("short_under")
    )
    plan = named.join(best, F.col("of").eqNullSafe(F.col("by")))
    thresholds = ("source_size", "target", "whole", "long_from", "long_under", "short_under")
    plan = plan.select("of", F.struct(*thresholds).alias("_plan"))

    of = plan["_plan"]
    under = F.when(F.col("_mix.magnitude") > of["long_from"], of["long_under"])
    extra = (F.col("_mix.cell") < under.otherwise(of["short_under"])).cast("int")
    return sized.join(plan, docs["source"].eqNullSafe(plan["of"])).select(
        *[docs[name] for name in docs.columns if name not in ("size", "source_size", "target", "copies")],
        F.col("_mix.size").alias("size"),
        of["source_size"].alias("source_size"),
        of["target"].alias("target"),
        (of["whole"] + extra).cast("int").alias("copies"),
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents: each row of docs as many times as the mix takes it."""
    counted = repeat_counts(docs.select(F.struct("*").alias("_row"), "doc_id", "source", "text"), **settings)
    return counted.where("copies > 0").select("_row", F.explode(F.expr("sequence(1, copies)"))).select("_row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return repeat_counts(docs).select("doc_id", "size", "source_size", "target", taken)
