"""Corpus operators on small made-up documents, held against plain Python."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

BLANKS = " \t\n\x0b\f\r"
LONG = " ".join(f"w{i % 700}" for i in range(6000))
BASE = "one two three four five six seven eight nine ten eleven twelve"
ROWS = [
    (1, BASE, "a", 1), (2, BASE, "a", 2), (2, BASE, "a", 2), (3, BASE + " more", "b", 3), (4, None, None, None), (5, "", "b", 5),
    (6, " \n\t ", "b", 6), (7, LONG, "a", 7), (8, LONG + " end", "c", 8), (9, "Größe 你好\nShared Line\nx", "c", 9),
    (10, "shared line \nRELEASED under the MIT License.", "c", 10), (11, "  SHARED line\n\nCC BY-NC 4.0", None, 11), (None, "no id here", "a", 12),
]
SCHEMA = "doc_id long, text string, source string, score long"  # score also clashes with names of results


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_every_operator_takes_an_empty_table(spark, docs):
    from colshare.llm import host_rules, licenses, line_dedup, mixing, near_dedup, order_minhash, placement
    from colshare.session import new_work_dir

    none = docs.where("false")
    assert mixing.mix_counts(none, (1.0,), 1.5, 2.0).isEmpty()
    assert licenses.scan_licenses(none).isEmpty()
    assert order_minhash.edit_pairs(none).isEmpty()
    assert placement.place(none, ["a", "b"], ["doc_id"]).isEmpty()
    assert host_rules.judge(none).isEmpty()
    assert near_dedup.near_duplicates(none).isEmpty()
    index = line_dedup.update_index(none, new_work_dir(spark, "none"))
    assert line_dedup.drop_shared_lines(none, index, 2).isEmpty()


def test_near_duplicates_match_all_pairs(docs):
    from colshare.llm.near_dedup import near_duplicates

    sets = {}
    for doc_id, text, *_ in ROWS:
        w = words(lower(text or ""))
        sets[doc_id] = {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()
    least = {d: d for d in sets}
    for _ in sets:
        for a, b in combinations([d for d in sets if d is not None and sets[d]], 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    got = near_duplicates(docs, shingle_words=2).collect()
    assert len(got) == len(ROWS)
    for r in got:
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), least[r["doc_id"]])
        assert r["kept"] == (r["doc_id"] == least[r["doc_id"]])


def test_texts_without_words_stand_alone(spark):
    """One such text in a file of its own, and a table of nothing else."""
    from colshare.llm.near_dedup import drop_near_duplicates, near_duplicates
    from colshare.session import new_work_dir

    path, schema = new_work_dir(spark, "wordless"), "doc_id long, text string, key string, _gone string"
    spark.createDataFrame([(i, f"{BASE} {i // 2}", "k", "g") for i in range(30)], schema).coalesce(1).write.parquet(f"{path}/a")
    for i, text in enumerate([None, "", " \n"]):
        spark.createDataFrame([(100 + i, text, "k", "g")], schema).write.parquet(f"{path}/b{i}")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.read.parquet(f"{path}/*"), shingle_words=2).collect()}
    assert len(got) == 33 and all(got[i] == i for i in (100, 101, 102)) and all(got[i] == 0 for i in range(30))
    assert {r["doc_id"] for r in drop_near_duplicates(spark.read.parquet(f"{path}/*"), shingle_words=2).collect()} == {0, 100, 101, 102}
    assert near_duplicates(spark.read.parquet(f"{path}/b0")).first()["kept"]


def test_small_sets_at_the_limit_are_linked(spark):
    """400 made-up pairs that have 4 of 5 two-word shingles in common."""
    from colshare.llm.near_dedup import near_duplicates

    rows = [(2 * i + j, " ".join([f"{c}{i}" for c in "abcde"] + ["z"] * j)) for i in range(400) for j in range(2)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).where("kept").count()
    assert got == 400


def test_texts_just_under_the_limit_are_not_all_compared(spark, monkeypatch, tmp_path):
    """Made-up near copies of one text: 40 with one word changed, and 40 that have 77 % in common with each of these."""
    from random import Random
    from uuid import uuid4

    from colshare.llm import near_dedup

    draw, confirm, rows = Random(4), near_dedup._confirm, []
    for i in range(81):
        text = [f"w{k}" for k in range(201)]
        for k in draw.sample(range(2, 200, 3), 0 if i == 0 else 1 if i <= 40 else 12):
            text[k] = f"new{i}-{k}"
        rows.append((i, " ".join(text)))
    folder = str(tmp_path)

    def counted(size, percent):
        def run(batches):
            def noted():
                for batch in batches:
                    with open(f"{folder}/{uuid4().hex}", "w") as f:
                        f.write(str(len(batch)))
                    yield batch
            return inner(noted())
        inner = confirm(size, percent)
        return run

    monkeypatch.setattr(near_dedup, "_confirm", counted)
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    assert {r["doc_id"] for r in got.where("kept").collect()} == {0, *range(41, 81)}
    assert 0 < sum(int(f.read_text()) for f in tmp_path.iterdir()) < 5 * len(rows)


def test_linked_sets_share_a_rare_key(spark):
    """Random sets of different sizes, many of them just at the limit."""
    from random import Random

    from colshare.llm.near_dedup import rare_keys

    draw, sets = Random(8), {}
    for i in range(80):
        sets[i] = set(range(60)) - set(draw.sample(range(60), draw.randint(0, 9))) | set(draw.sample(range(60, 90), draw.randint(0, 6)))
    held = spark.createDataFrame([(i, s) for i, own in sets.items() for s in own], "node long, shingle long")
    keys = rare_keys(held, 80)
    met = {tuple(r) for r in keys.alias("a").join(keys.alias("b"), "key").where(
        "a.node < b.node AND a.other = b.own AND a.n <= b.most AND b.n <= a.most").select("a.node", "b.node").distinct().collect()}
    linked = {(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert linked and linked <= met


def test_chains_become_one_component(spark):
    from colshare.llm.components import connected_components
    from colshare.session import new_work_dir

    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), new_work_dir(spark, "chain")).collect()
    assert {r["node"]: r["root"] for r in got} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_targets_fill_up_to_their_caps(spark):
    from colshare.llm.mixing import fill_targets

    rows = [("a", 100, 3.0), ("b", 1000, 1.0), ("c", 10, 2.0), (None, 500, 3.0), ("e", 0, 1.0)]
    got = {r["source"]: r["target"] for r in fill_targets(spark.createDataFrame(rows, "source string, source_size long, weight double"), 1.5, 2.0).collect()}
    caps, want, left = {s: 2.0 * n for s, n, _ in rows}, {}, 1.5 * 1610
    free = {s: w for s, _, w in rows}
    while free:
        level = left / sum(free.values())
        full = [s for s, w in free.items() if level * w > caps[s]] or None
        for s in full or list(free):
            want[s] = caps[s] if full else level * free[s]
            left -= want[s]
            del free[s]
    assert got == pytest.approx(want)


def test_mix_repeats_documents(docs):
    from colshare.llm.mixing import mix_counts, mix_documents

    again = [sorted(map(str, mix_counts(docs, (3.0, 1.0, 2.0), 1.5, 2.0, seed=3).collect())) for _ in range(2)]
    assert again[0] == again[1] and len(again[0]) == len(ROWS)
    mixed = mix_documents(docs, (3.0, 1.0, 2.0), 1.5, 2.0, seed=3)
    assert mixed.columns == docs.columns
    taken = sum(r["taken"] for r in mix_counts(docs, (3.0, 1.0, 2.0), 1.5, 2.0, seed=3).collect())
    assert sum(len(words(r["text"])) for r in mixed.collect()) == taken


def test_sources_miss_their_targets_by_less_than_a_document_left(spark):
    from colshare.llm.mixing import mix_counts

    sizes = {"a": [500] + [1] * 500, "b": [900, 40, 40, 7, 7, 7, 3], None: [250, 30, 20, 10], "d": [0, 0]}
    rows = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate((s, n) for s, own in sizes.items() for n in own)]
    for seed in range(4):
        got = mix_counts(spark.createDataFrame(rows, "doc_id long, text string, source string"), (3.0, 1.0, 2.0), 1.3, 2.0, seed=seed).collect()
        assert len(got) == len(rows)
        for source in sizes:
            own = [r for r in got if _source(rows, r) == source]
            whole = int(own[0]["target"] / own[0]["source_size"] + 1e-12) if own[0]["source_size"] else 0
            left = [r["size"] for r in own if r["size"] and r["taken"] == whole * r["size"]]
            missing = own[0]["target"] - sum(r["taken"] for r in own)
            assert -1e-6 <= missing < min(left, default=1), (seed, source)


def _source(rows, result):
    return rows[result["doc_id"]][2]


def test_license_places(docs):
    from colshare.llm.licenses import scan_licenses

    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert (got[10]["n_base"], got[10]["first_word"], got[10]["labels"]) == (1, 3, "mit")
    assert (got[11]["n_base"], got[11]["base_labels"], got[11]["n_words"]) == (1, "cc-by-nc", 7)
    assert (got[4]["n_words"], got[4]["first_word"], got[4]["labels"], got[4]["score"]) == (0, None, "", 0.0)


def test_longer_detections_suppress_those_inside(spark):
    from colshare.llm.licenses import scan_licenses

    text = "This is licensed under CC BY-NC-SA 4.0. SPDX-License-Identifier: BSD-3-Clause"
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["labels"] == "bsd-3-clause,cc-by-nc,cc-by-nc-sa" and row["base_labels"] == "cc-by-nc"


def test_every_text_with_a_notice_is_scanned(spark):
    from colshare.llm.licenses import scan_licenses

    texts = {"CC" + " -" * 40 + "BY\n\nNC": "cc-by-nc", "Released under Apache 2.0": "apache-2", "distributed under BSD 3-Clause": "bsd-3-clause",
             "available under Creative Commons Attribution 4.0": "cc-attribution", "in the public\ndomain": "public-domain", "permit license": ""}
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in got] == list(texts.values())
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["base_labels"]) == (1, 0, "cc-by-nc")


def test_every_place_of_a_licence_counts(spark):
    from colshare.llm.licenses import scan_licenses

    texts = {"Data licensed under CC BY-NC 4.0, text licensed under CC BY 4.0": "cc-by,cc-by-nc",
             "under the Mozilla Public License 1.1 or under the Mozilla Public License 2.0": "mpl-1.1,mpl-2"}
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in got] == list(texts.values())


def test_fingerprints_see_order_and_repetition(spark):
    from pyspark.sql import functions as F

    from colshare.llm.order_minhash import fingerprint, likeness

    w = [f"w{i}" for i in range(300)]
    texts = [" ".join(w), " ".join(w), " ".join(w[150:] + w[:150]), " ".join(w + w), " ".join(w[:290] + ["x"] * 10), "", "one"]
    prints = [r["f"] for r in spark.createDataFrame(list(enumerate(texts)), "i int, t string").withColumn("f", fingerprint(F.col("t"))).orderBy("i").collect()]
    near = lambda a, b: spark.range(1).select(likeness(F.lit(prints[a]), F.lit(prints[b])).alias("x")).first()["x"]
    assert near(0, 1) == 1 and near(5, 5) == 1 and near(0, 5) == 0
    assert near(0, 4) > 0.6 > near(0, 3) and near(0, 2) < 1


def test_texts_without_blanks_and_short_texts_have_likeness(spark):
    from pyspark.sql import functions as F

    from colshare.llm.order_minhash import fingerprint, likeness

    signs = [chr(0x4E00 + i * 37 % 5000) for i in range(900)]
    pairs = [("".join(signs[:800]), "".join(signs[:600] + signs[700:])), (BASE, BASE[:50] + "something"), ("".join(signs[:400]), "".join(signs[400:]))]
    near = [r["n"] for r in spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").orderBy("i").select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("n")).collect()]
    assert near[0] > 0.3 and near[1] > 0.3 and near[2] < 0.1


def test_edited_texts_follow_the_ids(docs):
    import hashlib

    from colshare.llm.order_minhash import edit_pairs

    got = {r["doc_id"]: r for r in edit_pairs(docs).collect()}
    edited = LONG[:len(LONG) - len(LONG) // 4] + (LONG + " end")[:len(LONG) // 4]
    assert got[7]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    last = ROWS[11][1]  # followed by the first row in order, the one without an id
    edited = last[:len(last) - len(last) // 4] + "no id here"[:len(last) // 4]
    assert got[11]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_slots_are_even_and_stable():
    from colshare.llm.placement import fill_slots

    names = [f"s{i}" for i in range(10)]
    before, after = fill_slots(names, 1009), fill_slots(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.25 * 1009
    with pytest.raises(ValueError):
        fill_slots(names, 1000)


def test_line_index_forgets_documents(spark, docs):
    from colshare.llm.line_dedup import drop_shared_lines, shared_lines, update_index
    from colshare.session import new_work_dir

    index = update_index(docs, new_work_dir(spark, "lines"))
    kept = {r["row"]["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in drop_shared_lines(docs, index, 3).collect()}
    assert kept[9] == (3, 1, "Größe 你好\nx") and kept[11] == (3, 1, "\nCC BY-NC 4.0")
    assert kept[4] == (1, 0, "") and kept[6] == (2, 0, " \n\t ")
    assert kept[1] == (1, 1, "")  # three documents are this line
    less = update_index(docs.where("doc_id = 11"), new_work_dir(spark, "lines"), index, remove=True)
    assert shared_lines(less, 3).count() == shared_lines(index, 3).count() - 1
    again = update_index(docs.where("doc_id = 11"), new_work_dir(spark, "lines"), less)
    assert sorted(map(str, shared_lines(again, 1).collect())) == sorted(map(str, shared_lines(index, 1).collect()))


def test_lines_follow_plain_counts_over_batches_and_shards(spark, monkeypatch):
    """Made-up lines, two of which differ only in a pattern that sums of powers can't tell apart."""
    from colshare.llm import line_dedup
    from colshare.session import new_work_dir

    monkeypatch.setattr(line_dedup, "SHARD_LINES", 20)
    pattern = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    twins = [pattern, pattern.translate(str.maketrans("ab", "ba"))]
    rng = np.random.default_rng(4)
    rows = [(i, "\n".join([f" Line {k} " for k in rng.integers(0, 90, 6)] + [twins[i % 2]] * (i < 8) + ["", "x" * 80])) for i in range(60)]
    key = lambda line: lower(line.strip(BLANKS))
    count = Counter(k for _, text in rows for k in {key(x) for x in text.split("\n")})
    docs, index = spark.createDataFrame(rows, "doc_id long, text string"), None
    for part in ("doc_id < 3", "doc_id >= 3 AND doc_id < 20", "doc_id >= 20"):
        index = line_dedup.update_index(docs.where(part), new_work_dir(spark, "lines"), index)
    assert index.count() > 2
    got = {r["row"]["doc_id"]: r["kept"] for r in line_dedup.drop_shared_lines(docs, index, 5).collect()}
    assert got == {i: "\n".join(x for x in text.split("\n") if not key(x) or count[key(x)] < 5) for i, text in rows}
    assert all(twins[i % 2] in got[i] for i in range(8))


def test_one_of_many_copies_keeps_its_lines(spark):
    from corpus_pipeline import without_shared_lines

    rows = [(i, "first line\n\nsecond line", 5) for i in range(3, 15)] + [(2, "own words\nsecond line", 5), (None, "first line", 5), (20, " \n", 5)]
    got = without_shared_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {2: "own words\nsecond line", 3: "first line\n", 20: " \n"}


def test_repeated_words_and_lines(docs, spark):
    from colshare.llm.host_rules import document_signals

    text = "a b c d e x a b c d e y\n\nq q q q q q q\nz\nz\n \n "
    rows = spark.createDataFrame([(1, text), (2, LONG), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in document_signals(rows, keep={"doc_id": "doc_id"}).collect()}
    w = words(text)
    seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    covered = {j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
    assert (got[1]["n_repeat_words"], got[1]["n_dup_lines"], got[1]["n_words"]) == (len(covered), 1, len(w))
    assert got[2]["n_repeat_words"] == 6000 and got[3]["n_words"] == 0


def test_host_rates_are_shrunk(spark):
    from colshare.llm.host_rules import host_rates

    rows = [("big", i < 90) for i in range(100)] + [("small", True)] + [(f"h{k}", i < 1) for k in range(9) for i in range(50)]
    rates = {r["host"]: r["rate"] for r in host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert 0.8 < rates["big"] < 0.9 and rates["small"] < rates["big"]


def test_junk_is_dropped_from_bad_hosts_only(spark):
    """Made-up texts: one with many symbols on each of two hosts, of which one has mostly failures."""
    from colshare.llm.host_rules import judge

    junk = BASE + " #### ####"
    rows = [(i, "too short" if i < 15 else BASE, "bad") for i in range(20)] + [(20, junk, "bad")]
    rows += [(100 + i, BASE, "good") for i in range(20)] + [(120, junk, "good"), (121, None, None)]
    got = {r["doc_id"]: r["kept"] for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, kept in got.items() if not kept} == {*range(15), 20, 121}
    alone = judge(spark.createDataFrame([r for r in rows if r[2] == "bad"], "doc_id long, text string, source string"))
    assert alone.where("doc_id = 20").first()["kept"]  # no worse than all documents


def test_code_words_are_optimal_and_decode():
    from colshare.llm.huffman import STRETCH, Code, code_lengths

    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert code_lengths(counts, 16).tolist() == [7, 7, 6, 5, 4, 3, 2, 1]
    assert max(code_lengths(counts, 4)) == 4 and sum(2.0 ** -code_lengths(counts, 4)) <= 1
    rng = np.random.default_rng(1)
    sizes = np.array([1, 128, 129, 5000, 3])
    ids = np.minimum(rng.geometric(0.01, sizes.sum()), 900)
    code = Code(*np.unique(ids, return_counts=True))
    bits, starts, offset = code.encode(ids, sizes)
    marks = np.concatenate([offset[a:a + n:STRETCH] + 32 * s for a, n, s in zip(np.cumsum(sizes) - sizes, sizes, starts)])
    assert (code.decode(bits.tobytes(), marks, sizes) == ids).all()


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    from colshare.llm.huffman import read_tokens, write_tokens
    from colshare.session import new_work_dir

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    where = new_work_dir(spark, "tokens")
    with open(path, encoding="utf-8") as f:
        write_tokens(docs, where, f.read(), end=1)
    library, start = Tokenizer.from_file(path), 0
    got = sorted(read_tokens(spark, where).collect(), key=lambda r: r["start"])
    for r, row in zip(got, sorted(ROWS, key=lambda x: (x[0] is not None, x[0] or 0)), strict=True):
        ids = np.array(library.encode(row[1] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (r["doc_id"], r["start"], zlib.crc32(r["ids"])) == (row[0], start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_pieces_take_the_best_path_and_decode(docs):
    from colshare.llm.lattice import Lattice, PieceTable, decode_pieces, encode_pieces

    table = PieceTable([" ", "a", "b", "ab", " ab", "aba"], [300, 301, 302, 303, 304, 305], [-5.0, -5.0, -5.0, -6.0, -7.0, -6.5], list(range(256)))
    own = lambda text: Lattice(table).encode([text])[0].tolist()
    assert own("aba") == [300, 305] and own("") == [] and own("é") == [300, 0xC3, 0xA9]
    rows = decode_pieces(encode_pieces(docs, table), table).collect()
    assert all(r["decoded"] == (r["row"]["text"] or "") for r in rows) and len(rows) == len(ROWS)


def test_pieces_are_those_of_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    from colshare.llm.lattice import Lattice, PieceTable

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_file=path), Lattice(PieceTable.from_model(path))
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = ["Ach", "Größe 你好  x", "unbelievable" * 30, "你好吗" * 50, *[r["text"] for r in docs.select("text").collect() if r["text"]]]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text)


def test_long_texts_are_encoded_in_parts(spark):
    """A made-up text of a million new words' characters, one long word and repeated rows."""
    from colshare.llm.lattice import Lattice, PieceTable, decode_pieces, encode_pieces

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table = PieceTable.from_model(path)
    text = " ".join(f"{i * 7919:x}" for i in range(150_000)) + " " + "xyzzy" * 2000
    rows = decode_pieces(encode_pieces(spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string"), table), table).collect()
    assert sorted(r["decoded"] == (r["row"]["text"] or "") for r in rows) == [True] * 3
    short = text[:400]
    assert Lattice(table).encode([short])[0][:100].tolist() == next(r["ids"] for r in rows if r["row"]["text"])[:100]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(none, table), table).isEmpty()


def test_scoring_many_texts_takes_little_memory():
    import tracemalloc

    import pyarrow as pa

    from colshare.llm import toxicity

    texts = [" ".join(f"w{chr(97 + (i + k) % 26)}" for k in range(1000)) for i in range(1500)]  # 4.5 MB, made up
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["row", "text"])
    score = toxicity._score(toxicity.ToxicityModel(toxicity.ChainField.new(), np.zeros(3)))
    tracemalloc.start()
    try:
        assert sum(len(part) for part in score(iter([batch]))) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 250e6


def test_toxic_words_are_learned_from_document_labels(spark):
    """Made-up words; "grumble" and "snark" stand for toxic ones."""
    from colshare.llm.toxicity import score_documents, train

    rng, plain = np.random.default_rng(2), [f"{a}{b}" for a in "bcdfgh" for b in ("ale", "ore", "int", "ump")]
    rows = []
    for i in range(400):
        w = list(rng.choice(plain, 30))
        if i % 4 == 0:
            w[5] = ["grumble", "snark"][i % 8 // 4]
        rows.append((i, " ".join(w), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(df.select("doc_id", "text"), df.where("doc_id < 300"))
    got = {r["row"]["doc_id"]: r for r in score_documents(df, model).collect()}
    assert all((got[i]["score"] >= 0.5) == bool(t) for i, _, t in rows[300:])
    span = got[304]["spans"][0]
    assert rows[304][1][span["start"]:span["end"]] in ("grumble", "snark")
    assert score_documents(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first()["score"] < 0.5
