"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes (spark, folder) and returns one row per document of the whole table.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshare.llm import (host_rules, huffman, lattice, licenses, line_dedup, manifest, mixing, near_dedup, order_minhash, packing,
                          placement, toxicity, vector_codes)
from colshare.llm.columns import LOWER, UPPER
from colshare.session import materialize, new_work_dir

MIX = {"weights": (3.0, 1.0, 2.0), "share": 1.5, "max_epochs": 2.0, "seed": 17}
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, sources weighing
    3, 1, 2 in turn and none repeated more than twice."""
    return mixing.mix_counts(documents(spark, folder), **MIX)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's order-sensitive fingerprint, held against an edited copy and the next one."""
    return order_minhash.edit_pairs(documents(spark, folder))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The documents written to 64 shards of almost equal size, with each one's shard."""
    return placement.write_shards(documents(spark, folder), new_work_dir(spark, "shards"), SHARDS, ["doc_id"])


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals of each document and a verdict that takes its source's record into account."""
    return host_rules.judge(documents(spark, folder))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of each document: counted places of fixed phrases, and rule labels."""
    return licenses.scan_licenses(documents(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, size and checksum in Huffman-coded files of token ids."""
    path = new_work_dir(spark, "token-files")
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
    huffman.write_tokens(documents(spark, folder), path, definition, end=1)
    return huffman.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates by two-word shingles, and whether it stays."""
    return near_dedup.near_duplicates(documents(spark, folder), shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", "kept")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that ten documents or more hold. The documents enter the index in two
    batches, so the filters tell which lines of the second one are new."""
    docs = documents(spark, folder).select("doc_id", "text")
    index, half = None, F.pmod(F.xxhash64("doc_id"), F.lit(2))
    for turn in range(2):
        index = line_dedup.update_index(docs.where(half == turn), new_work_dir(spark, "line-index"), index)
    return line_dedup.drop_shared_lines(docs, index, min_docs=10).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def held_out():
    """One document in five is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.train(documents(spark, folder), labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity by a model learned from four fifths of the labels."""
    scored = toxicity.score_documents(documents(spark, folder).select("doc_id", "text"), toxicity_model(spark, folder))
    return scored.select("row.doc_id", "score", "spans").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def piece_table() -> lattice.PieceTable:
    return lattice.PieceTable.from_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's subword pieces, and whether decoding them gives its text again."""
    docs, table = documents(spark, folder).select("doc_id", "text"), piece_table()
    coded = lattice.decode_pieces(lattice.encode_pieces(docs, table), table)
    same = F.col("decoded") == F.coalesce("row.text", F.lit(""))
    return coded.select("row.doc_id", "ids", F.size("ids").alias("n_pieces"), same.alias("round_trip"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding in 16 bytes, with its error and the error of all embeddings of its label."""
    coded, books = vector_codes.compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = materialize(coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"), new_work_dir(spark, "vector-codes"))
    totals = materialize(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), new_work_dir(spark, "label-errors"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in a Merkle tree over languages, held against the document as it might
    have been tampered with: one in three has its capitals A-Z turned into small letters."""
    docs = documents(spark, folder)
    columns = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, manifest.record_digest([*columns, F.translate("text", UPPER, LOWER)]))
    leaves = docs.select("doc_id", "lang", manifest.record_digest([*columns, "text"]).alias("leaf"), tampered.alias("tampered"))
    proved = manifest.prove_rows(leaves, "lang", "doc_id", "leaf")
    siblings = F.flatten(F.transform(F.arrays_zip("before", "after"), lambda s: F.array(s["before"], s["after"])))
    folded = manifest.fold(F.coalesce("row.tampered", "leaf"), F.col("before"), F.col("after"))
    return proved.select("row.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents as training sequences of powers of two, 2048 ids at most."""
    path = new_work_dir(spark, "sequences")
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    packing.write_sequences(documents(spark, folder), path, definition, end=1)
    return packing.read_sequences(spark, path).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
