"""Find near-duplicate documents with b-bit MinHash.

A document is the set of its word shingles. 190 minima of hashed shingles form 38 bands of five;
documents that agree in a band are candidates. Of each minimum only the two lowest bits are kept
in a packed signature: counting equal ones, less those that agree by chance, estimates the
similarity of a candidate pair. Pairs that can reach the limit by that estimate are confirmed on the
whole texts. Two sets with 80 % in common share no band once in three million cases.

Documents with equal sets are one node from the start. For a few rounds, each band's bucket has a
hub, and every node is confirmed against the hub that it is most like. What is left are mostly texts
just under the limit to many others. Their signatures can't tell them from links, but their rarest
shingles can: linked sets have so much in common that one of these is shared (see :func:`rare_keys`).
So only nodes of different groups with such a shingle in common are still compared. Most members of
a group of near copies then meet few others; those close to the limit may still meet many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshare.llm.columns import text_or_empty
from colshare.llm.components import connected_components, follow
from colshare.llm.shingles import Hasher, chunks, mix, shingle_sets
from colshare.session import materialize, new_work_dir

HASHES, BAND_ROWS, KEPT_BITS = 192, 5, 2
BANDS = HASHES // BAND_ROWS
CHANCE = 2.0 ** -KEPT_BITS
# Four standard errors of the estimate at a similarity of 0.8.
SLACK = 0.14
HUB_ROUNDS = 2
# Sets are sorted by size into classes that are this much apart.
SIZE_STEP = 1.05
PAIR = ["a", "b", "root_a", "root_b"]


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, rng = Hasher(), np.random.default_rng(5)
        factors = rng.integers(1, 1 << 31, HASHES).astype("uint32") * np.uint32(2) + np.uint32(1)
        shifts = rng.integers(0, 1 << 32, HASHES).astype("uint32")
        salts = rng.integers(0, 1 << 63, (HASHES, 1)).astype("uint64")
        places = np.arange(BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
        for rows, data, ends in chunks(batches):
            text, _, _, words = hasher.words(data, ends)
            text, sets = shingle_sets(text, words, size)
            first = np.flatnonzero(np.diff(text, prepend=-1))
            filled = text[first]
            n = np.bincount(text, minlength=len(rows))
            minima = np.empty((HASHES, len(first)), "uint32")
            small = (sets >> np.uint64(32)).astype("uint32")
            for k in range(HASHES if len(first) else 0):
                minima[k] = np.minimum.reduceat(small * factors[k] + shifts[k], first)
            # Two independent sums over a set name it.
            name = np.zeros((len(rows), 2), "uint64")
            if len(first):
                name[filled, 0] = np.add.reduceat(mix(sets), first)
                name[filled, 1] = np.add.reduceat(mix(sets ^ np.uint64(0x5555555555555555)), first)
            band = np.zeros((len(first), BANDS), "uint64")
            for k in range(BAND_ROWS):
                band = mix(band * np.uint64(31) + minima[places[:, k]].T.astype("uint64") + np.uint64(1))
            band = mix(band + np.arange(BANDS, dtype="uint64"))
            # The low bits of different minima are equal by chance only if each position hashes anew.
            low = mix(mix(minima + salts))
            planes = [np.packbits((low >> np.uint64(b)) & np.uint64(1) > 0, axis=0).T for b in range(KEPT_BITS)]
            packed = np.ascontiguousarray(np.concatenate(planes, axis=1))
            at = np.full(len(rows), -1)
            at[filled] = np.arange(len(first))
            bands = [band[i].view("int64") if i >= 0 else None for i in at]
            bits = [packed[i].copy().view("int64") if i >= 0 else None for i in at]
            yield pa.record_batch(
                [rows["doc_id"], rows["text_key"], pa.array(n, pa.int64()),
                 pa.array([name[i].tobytes() if n[i] else None for i in range(len(rows))], pa.binary()),
                 pa.array(bits, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "node", "bits", "bands"])
    return run


def estimate(a: Column, b: Column) -> Column:
    """Estimated similarity of two packed signatures: the share of minima with equal low bits,
    corrected for those that are equal by chance."""
    longs = HASHES // 64
    differ = [F.bit_count(reduce(lambda x, y: x.bitwiseOR(y), [
        F.get(a, p * longs + i).bitwiseXOR(F.get(b, p * longs + i)) for p in range(KEPT_BITS)])) for i in range(longs)]
    return ((1 - sum(differ[1:], differ[0]) / HASHES) - CHANCE) / (1 - CHANCE)


def _confirm(size: int, percent: int):
    """The roots of the pairs whose sets have ``percent`` of their union in common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()

        def sets(rows: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
            found, base = [], 0
            for part, data, ends in chunks(iter([rows]), column):
                text, _, _, words = hasher.words(data, ends)
                text, hashes = shingle_sets(text, words, size)
                found.append((text + base, hashes))
                base += len(part)
            return tuple(np.concatenate(x) for x in zip(*found))

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                (ia, a), (ib, b) = sets(part, "text_a"), sets(part, "text_b")
                pair, hashes = np.concatenate([ia, ib]), np.concatenate([a, b])
                order = np.lexsort((hashes, pair))
                pair, hashes = pair[order], hashes[order]
                both = (pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1])
                common = np.bincount(pair[1:][both], minlength=len(part))
                union = np.bincount(pair, minlength=len(part)) - common
                yield part.select(["root_a", "root_b"]).rename_columns(["a", "b"]).filter(pa.array(100 * common >= percent * union))
    return run


def _list_shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for rows, data, ends in chunks(batches):
            text, _, _, words = hasher.words(data, ends)
            text, sets = shingle_sets(text, words, size)
            yield pa.record_batch([rows["node"].take(pa.array(text)), pa.array(sets.view("int64"))], ["node", "shingle"])
    return run


def rare_keys(held: DataFrame, percent: int) -> DataFrame:
    """Keys of sets, given as rows of (node, shingle), such that linked sets have one in common.

    Let all sets list their shingles from the rarest to the most frequent. If two sets of n and m
    shingles are linked, they share at least percent * (n + m) / (100 + percent), and no more than are left
    in either list from the first shared one on. So a shingle with ``left`` ones from there on can be
    the first one shared only with sets of at most ``most`` = left * (100 + percent) / percent - n shingles.
    Keys are such a shingle and the size classes of both sets, ``own`` and ``other``. Shingles of one
    set only are no keys.
    """
    def size_class(n: Column) -> Column:
        return F.floor(F.log(F.greatest(n, F.lit(1))) / F.log(F.lit(SIZE_STEP))).cast("int")

    n = F.col("n")
    listed = held.join(held.groupBy("shingle").count(), "shingle").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("listed"))
    each = listed.select("node", F.size("listed").cast("long").alias("n"), F.posexplode("listed").alias("at", "item")).where("item.count > 1")
    least = F.floor(n * percent / 100)
    most = F.least(F.ceil(n * 100 / percent), F.floor((n - F.col("at")) * (100 + percent) / percent) - n)
    reach = each.withColumn("most", most).where(F.col("most") >= least).withColumn("own", size_class(n))
    keyed = reach.withColumn("other", F.explode(F.sequence(size_class(least), size_class(F.col("most")))))
    key = F.xxhash64("item.shingle", F.least("own", "other"), F.greatest("own", "other"))
    return keyed.select("node", key.alias("key"), "at", "n", "most", "own", "other")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text", work_dir: str | None = None) -> DataFrame:
    """Rows of (doc_id, text_key, n_shingles, component_id, kept), one per row of ``docs``.

    Documents are linked if their shingle sets have at least ``percent`` of the union in common;
    ``component_id`` is the smallest id that links lead to, and the document with it is ``kept``.
    A text with fewer words than a shingle is one shingle; texts without words (or NULL) are linked
    with nothing. Rows that repeat an id stay or go together. A row without an id is kept if its
    component has no id at all.
    """
    work = work_dir or new_work_dir(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.md5(text_or_empty(text_col)).alias("text_key"), text_or_empty(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    signed = materialize(rows.mapInArrow(_sign(shingle_words), f"doc_id {id_type}, text_key string, n_shingles long, "
                                         "node binary, bits array<long>, bands array<long>"), work + "/signed")
    nodes = materialize(signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("least"),
        F.min("bits").alias("bits"), F.min("bands").alias("bands")), work + "/nodes")
    banded = nodes.select("node", F.explode("bands").alias("key"))
    full = banded.groupBy("key").agg(F.min("node").alias("_a"), F.max("node").alias("_b")).where("_a != _b").select("key")
    shared = materialize(banded.join(full, "key").join(nodes.select("node", "bits"), "node"), work + "/shared")
    near, limit = estimate(F.col("a.bits"), F.col("b.bits")), percent / 100 - SLACK
    pair = [F.col("a.node"), F.col("b.node"), F.col("a.root"), F.col("b.root")]

    wanted = nodes.join(shared.select("node").distinct(), "node", "left_semi").select("node", "first.*")
    texts = materialize(wanted.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}).join(
        rows, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))).select("node", "text")
        .dropDuplicates(["node"]), work + "/texts")

    def merged(pairs: DataFrame, name: str) -> DataFrame:
        """Where the roots of pairs move to that are alike on their whole texts."""
        read = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        links = materialize(read.mapInArrow(_confirm(shingle_words, percent), "a binary, b binary"), f"{work}/links-{name}")
        return connected_components(links, f"{work}/components-{name}")

    moves = []

    def apart(rows: DataFrame, name: str) -> DataFrame:
        """Members of the keys whose nodes are not all connected yet."""
        split = rows.groupBy("key").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).where("_a != _b").select("key")
        return materialize(rows.join(split, "key"), f"{work}/apart-{name}")

    def meet_hubs(rest: DataFrame, name: str, *rank: Column | str) -> DataFrame:
        """Confirm each node against the likest of its keys' hubs, which are the lowest by ``rank``."""
        hubs = rest.groupBy("key").agg(F.min(F.struct(*rank, "node", "root", "bits")).alias("hub")) \
            .select("key", "hub.node", "hub.root", "hub.bits")
        pairs = rest.alias("b").join(hubs.alias("a"), "key").where((F.col("a.root") != F.col("b.root")) & (near >= limit))
        best = pairs.select(near.alias("near"), *pair).toDF("near", *PAIR).groupBy("b").agg(F.max(F.struct("near", *PAIR)).alias("best"))
        moves.append(merged(best.select("best.*").select(*PAIR), name))
        return apart(follow(rest, moves[-1], "root"), name)

    rest = shared.withColumn("root", F.col("node"))
    for turn in range(HUB_ROUNDS):
        # Ranks are dealt anew in each round. Buckets with the same nodes have the same hub.
        rest = meet_hubs(rest, f"bands-{turn}", F.xxhash64(F.lit(turn), "node").alias("rank"))
    left = materialize(rest.select("node", "root").distinct(), f"{work}/left")
    held = materialize(texts.join(left, "node", "left_semi").mapInArrow(_list_shingles(shingle_words), "node binary, shingle long"),
                       f"{work}/held")
    met = apart(materialize(rare_keys(held, percent), f"{work}/keyed").join(left, "node"), "keys").join(nodes.select("node", "bits"), "node")
    # The fewer rarer shingles a set has, the nearer it is to what its group has in common.
    rest = meet_hubs(met, "rare", "at")
    # Members of a key's largest group need not be compared with each other.
    largest = rest.groupBy("key", "root").count().groupBy("key").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
    outside = rest.join(largest, "key").where("root != main")
    across = outside.alias("a").join(rest.alias("b"), "key").where(
        (F.col("a.root") != F.col("b.root")) & ((F.col("b.root") == F.col("main")) | (F.col("a.root") < F.col("b.root")))
        & (F.col("a.other") == F.col("b.own")) & (F.col("a.n") <= F.col("b.most")) & (F.col("b.n") <= F.col("a.most")) & (near >= limit))
    moves.append(merged(across.select(*pair).toDF(*PAIR).distinct(), "across"))
    members = nodes.select("node", "least", F.col("node").alias("root"))
    for moved in moves:
        members = follow(members, moved, "root")
    members = materialize(members, work + "/members")
    named = members.join(members.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    linked = signed.where("node IS NOT NULL").join(named, "node").select("doc_id", "text_key", "n_shingles", "component_id")
    alone = signed.where("node IS NULL").select("doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept."""
    found = near_duplicates(docs, shingle_words, percent, id_col, text_col)
    gone = found.where("NOT kept").select(F.struct("doc_id", "text_key").alias("key")).distinct().alias("gone_documents")
    key = F.struct(F.col(id_col), F.md5(text_or_empty(text_col)))
    return docs.join(gone, key.eqNullSafe(F.col("gone_documents.key")), "left_anti")
