"""From raw documents to packed training windows, in five stages.

Each stage takes the documents that the one before it left, with the same columns, and the folder of
the stored tables. `run` writes every stage's result before the next one starts, so a failure costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.llm.jaccard_join import near_groups
from solvelog.llm.line_dedup import remove_repeated_lines
from solvelog.llm.mixing import mix
from solvelog.llm.packing import pack_documents
from solvelog.llm.tables import run_folder, stored, tokenizer_file
from solvelog.llm.toxicity import REJECT_FROM, held_out, score_toxicity, train_toxicity
from solvelog.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the stored labels doesn't take for toxic."""
    weights = train_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return score_toxicity(docs, weights).where(F.col("score") < REJECT_FROM).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has. What has nothing else goes."""
    left = remove_repeated_lines(docs, run_folder(spark, "pipeline_lines"))
    left = left.where(r"removed_lines = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group whose five-word shingles agree to 80 %."""
    folder = run_folder(spark, "pipeline_copies")
    # Few documents go. Once their ids are stored, Spark knows that and leaves the texts where they are.
    gone = stored(near_groups(docs, folder).where("doc_id != component_id").select("doc_id"), folder, "gone")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources come to their target shares."""
    return mix(docs).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents, each with its place in a training window."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all stored documents."""
    folder = run_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), folder, name)
    return STAGES[-1][1](spark, docs, sf_dir)
