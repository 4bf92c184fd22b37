"""Prepare a document table for training: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder) and returns a DataFrame; :func:`run` writes what a stage
returns and hands it, read back, to the next one. ``folder`` holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshare.llm import lattice, line_dedup, mixing, near_dedup, queries, toxicity
from colshare.llm.columns import BLANKS
from colshare.session import materialize, new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model finds more likely toxic than not."""
    model = queries.toxicity_model(spark, folder)
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return toxicity.score_documents(whole, model).where("score < 0.5").select("row.doc.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep lines that ten documents or more hold only in the first of them, and drop documents of
    which nothing visible is left. So one of many copies stays whole."""
    index = line_dedup.update_index(docs, new_work_dir(spark, "line-index"))
    cleaned = line_dedup.drop_shared_lines(docs, index, min_docs=10, keep_in_first="doc_id") \
        .where((F.col("n_dropped") == 0) | (F.btrim("kept", F.lit(BLANKS)) != ""))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[new.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that the sources get their shares of words."""
    return mixing.mix_documents(docs, **queries.MIX)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the subword pieces of their texts."""
    return lattice.encode_pieces(docs, queries.piece_table()).select("row.*", "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_shared_lines),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each over all that the one before it kept."""
    docs, work = queries.documents(spark, folder), new_work_dir(spark, "corpus")
    for turn, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{work}/{turn}")
    return docs
