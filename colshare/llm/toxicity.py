"""Score documents for toxicity by tagging toxic words with a conditional random field.

Labels are given for documents, not for words. So words get labels first: a word, or a word's
beginning, that stands in far more toxic documents than chance explains (a likelihood ratio test)
marks toxic tokens there. From these the field learns weights for words and beginnings, and how toxic
tokens follow one another. Its forward-backward marginals give every token's probability; the
sum and the largest of them, through a fitted logistic curve, give the document's score, and
tokens above one half are the offending spans.

Only the model is fitted on a sample, of a stated number of labelled documents of each class; whole
texts of all documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshare.llm.columns import text_or_empty
from colshare.llm.crf import HASH_BITS, ChainField
from colshare.llm.shingles import Hasher, byte_classes, chunks
from colshare.session import materialize, new_work_dir

LETTERS = byte_classes(letters=b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'")
BEGINNINGS = (4, 5, 6)  # bytes
CHAIN = 32
MARKER_ROUNDS = 6
MIN_RATIO = 30.0  # likelihood ratio statistic of a marker; chance gives 10.8 once in 1,000 words


@dataclass
class ToxicityModel:
    field: ChainField
    curve: np.ndarray  # constant, log(1 + sum), largest marginal

    def score(self, total: np.ndarray, most: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(total, most) @ self.curve, -30, 30)))


def _inputs(total: np.ndarray, most: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), most], 1)


def _tokens(data: np.ndarray, ends: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Runs of letters: text index, first byte, end byte, and feature places (tokens, features)."""
    text, starts, stops, words = hasher.words(data, ends)
    low = hasher.classes[data]
    hashes = [words] + [hasher.spans(low, starts, np.minimum(starts + n, stops)) ^ np.uint64(n << 56)
                        for n in BEGINNINGS]
    places = np.stack([h >> np.uint64(64 - HASH_BITS) for h in hashes], 1).astype("int32")
    return text, starts, stops, np.maximum(places, 1)


def _chains(text: np.ndarray, places: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's tokens dealt into chains of 32, the last filled up: (chains, tokens, features),
    and each token's place in them."""
    counts = np.bincount(text, minlength=n_texts)
    rows = -(-counts // CHAIN)
    base = (np.cumsum(rows) - rows) * CHAIN - (np.cumsum(counts) - counts)
    at = np.arange(len(text)) + base[text]
    out = np.zeros((int(rows.sum()) * CHAIN, places.shape[1]), "int32")
    out[at] = places
    return out.reshape(-1, CHAIN, places.shape[1]), at


def _features(marked: np.ndarray):
    """How many toxic and other documents of a partition have each feature, leaving out toxic documents
    with a marked one. Place 0 counts all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = Hasher(LETTERS), np.zeros((2, 1 << HASH_BITS), "int64")
        for rows, data, ends in chunks(batches):
            text, _, _, places = _tokens(data, ends, hasher)
            toxic = rows["toxic"].to_numpy(zero_copy_only=False)
            explained = (np.bincount(text, marked[places].any(1), len(rows)) > 0) & (toxic == 1)
            every = np.concatenate([np.arange(len(rows)) << HASH_BITS,
                                    np.repeat(text, places.shape[1]).astype("int64") << HASH_BITS | places.ravel()])
            own = np.unique(every)
            own = own[~explained[own >> HASH_BITS]]
            np.add.at(counts, (toxic[own >> HASH_BITS], own & ((1 << HASH_BITS) - 1)), 1)
        seen = np.flatnonzero(counts.sum(0))
        yield pa.record_batch([pa.array(seen), pa.array(counts[1, seen]), pa.array(counts[0, seen])], ["place", "toxic", "other"])
    return run


def _markers(sample: DataFrame) -> np.ndarray:
    """Marks the features that toxic documents have far more often.

    The strongest are marked first, and then only toxic documents without any of them count: the
    other words of a toxic document that has many copies explain nothing new. At most 2^20
    counts reach the driver.
    """
    marked = np.zeros(1 << HASH_BITS, bool)
    for _ in range(MARKER_ROUNDS):
        rows = sample.mapInArrow(_features(marked), "place long, toxic long, other long").groupBy("place").agg(
            F.sum("toxic").alias("a"), F.sum("other").alias("b")).where("a > 3 OR place = 0").orderBy("place").toPandas()
        place, a, b = rows["place"].to_numpy("int64"), rows["a"].to_numpy("float64"), rows["b"].to_numpy("float64")
        share = min(max(a[0] / (a[0] + b[0]), 1e-9), 1 - 1e-9)
        ratio = 2 * (a * np.log(np.maximum(a, 1) / ((a + b) * share)) + b * np.log(np.maximum(b, 1) / ((a + b) * (1 - share))))
        ratio[a * (1 - share) < 5 * b * share] = 0  # less than five times as common in toxic documents
        if ratio.max() < MIN_RATIO:
            break
        marked[place[ratio >= max(MIN_RATIO, ratio.max() / 3)]] = True
    return marked


def _examples(marked: np.ndarray, most: int):
    """Chains to learn from: up to ``most`` with marked tokens of each toxic document, and one other of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(LETTERS)
        for rows, data, ends in chunks(batches):
            text, _, _, places = _tokens(data, ends, hasher)
            toxic = rows["toxic"].to_numpy(zero_copy_only=False)
            chains, at = _chains(text, places, len(rows))
            states = np.zeros(len(chains) * CHAIN, "uint8")
            states[at] = marked[places].any(1) & (toxic[text] == 1)
            states = states.reshape(-1, CHAIN)
            owner = np.zeros(len(chains), "int64")
            owner[at // CHAIN] = text
            found = np.flatnonzero(states.any(1))
            rank = np.arange(len(found)) - np.searchsorted(owner[found], owner[found])
            plain = np.flatnonzero(~states.any(1))
            plain = plain[np.unique(owner[plain], return_index=True)[1]]
            keep = np.concatenate([found[rank < most], plain])
            yield pa.record_batch([pa.array([c.tobytes() for c in chains[keep]], pa.binary()),
                                   pa.array([s.tobytes() for s in states[keep]], pa.binary())], ["chain", "states"])
    return run


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(LETTERS)
        for rows, data, ends in chunks(batches):
            text, starts, stops, places = _tokens(data, ends, hasher)
            chains, at = _chains(text, places, len(rows))
            each = model.field.marginals(chains).ravel()[at] if len(chains) else np.zeros(0)
            total = np.bincount(text, each, len(rows)).astype("float64")  # integers if there is no word
            most = np.zeros(len(rows))
            np.maximum.at(most, text, each)
            # Offsets count code points: bytes that don't continue one.
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            begins = chars[np.concatenate([[0], ends[:-1]])]
            bad = np.flatnonzero(each >= 0.5)
            spans = [[] for _ in range(len(rows))]
            for i, a, b in zip(text[bad], chars[starts[bad]], chars[stops[bad]]):
                spans[i].append({"start": int(a - begins[i]), "end": int(b - begins[i])})
            yield pa.record_batch(
                [rows["row"], pa.array(total), pa.array(most), pa.array(model.score(total, most)),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["row", "total", "most", "score", "spans"])
    return run


def score_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns but the text), ``score`` from 0 to 1, and ``spans``, the
    code point offsets of toxic words; ``total`` and ``most`` are the sum and largest marginal. Texts
    without words (or NULL) get the score of a text with no toxic word."""
    rest = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*rest).alias("row"), text_or_empty(text_col).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_score(model), f"row {kind}, total double, most double, score double, spans array<struct<start:int,end:int>>")


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, id_col: str = "doc_id", text_col: str = "text",
          max_chains: int = 8, work_dir: str | None = None) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` toxic and as many other documents.

    Of a document, the field learns from up to ``max_chains`` stretches with toxic words and one other. ``labels`` has (doc_id, toxic); rows with a NULL in either are left out. The sample follows a hash
    of the ids, so it is the same in each run. Without documents of both classes, every text gets
    the share of toxic labels as its score.
    """
    spark = docs.sparkSession
    work = work_dir or new_work_dir(spark, "toxicity")
    known = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")) \
        .where("_id IS NOT NULL AND toxic IN (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    pick = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("_id"), "_id").limit(max_rows) for c in (0, 1)]
    # At most 2 * max_rows ids and labels are broadcast.
    sample = docs.select(F.col(id_col).alias("_id"), text_or_empty(text_col).alias("text")) \
        .join(F.broadcast(pick[0].unionByName(pick[1])), "_id").select("toxic", "text")
    sample = materialize(sample, work + "/sample")
    field = ChainField.new()
    count = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(count) < 2:
        share = sizes.get(1, 0) / max(1, sum(sizes.values()))
        share = min(max(share, 1e-6), 1 - 1e-6)
        return ToxicityModel(field, np.array([np.log(share / (1 - share)), 0, 0]))
    marked = _markers(sample)
    rows = sample.mapInArrow(_examples(marked, max_chains), "chain binary, states binary").orderBy(F.xxhash64("chain"), "chain").toPandas()
    if len(rows):
        chains = np.frombuffer(b"".join(rows["chain"]), "int32").reshape(-1, CHAIN, 1 + len(BEGINNINGS))
        field.fit(chains, np.frombuffer(b"".join(rows["states"]), "uint8").reshape(-1, CHAIN).astype("int64"))
    scored = score_documents(sample, ToxicityModel(field, np.zeros(3))).select("row.toxic", "total", "most").toPandas()
    toxic = scored["toxic"].to_numpy()
    weight = np.array([sizes[c] / count[c] for c in (0, 1)])[toxic]
    return ToxicityModel(field, _fit_curve(_inputs(scored["total"].to_numpy(), scored["most"].to_numpy()), toxic, weight))


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a little shrinkage, by Newton's steps."""
    curve, shrink = np.zeros(x.shape[1]), np.diag([1e-6, 1e-2, 1e-2]) * weight.sum() / 100
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weight * (y - p)) - shrink @ curve
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + shrink + 1e-9 * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve
