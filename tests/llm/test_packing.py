"""Training sequences held against the tokenizer's own ids; all texts are made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest


def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_lengths_are_the_set_bits():
    from colshare.llm.packing import piece_lengths

    assert piece_lengths(2048 * 2 + 13) == [2048, 2048, 8, 4, 1] and piece_lengths(0) == [] and piece_lengths(5, 2) == [2, 2, 1]


def test_odd_texts_get_the_library_ids():
    from tokenizers import Tokenizer

    from colshare.llm.byte_tokens import ByteTokenizer

    own, library = ByteTokenizer(definition()), Tokenizer.from_str(definition())
    assert own.fast
    texts = ["", " ", "\n\n  a  \n b", "it's 12³ Größe　你好́!?", "a <|endoftext|>b", "x" * 5000, " " * 5000 + "y", "\x00\x1c\x85", "\U0001f600 " * 9]
    for text in texts:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    from colshare.llm.packing import read_sequences, write_sequences
    from colshare.session import new_work_dir

    long = " ".join(f"w{i * 7919 % 10007}" for i in range(9000))
    rows = [(1, "one two three", 5), (1, "one two three", 5), (None, "no id", 1), (2, None, 0), (3, "", 0), (4, long, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(3)
    path = new_work_dir(spark, "sequences")
    write_sequences(docs, path, definition(), end=1)
    got, library = read_sequences(spark, path).collect(), Tokenizer.from_str(definition())
    assert len({r["sequence_id"] for r in got}) == len(got)
    assert all(len(r["ids"]) == 4 * r["length"] and r["length"] in [1 << b for b in range(12)] for r in got)
    for doc_id, text, copies in [(1, "one two three", 2), (None, "no id", 1), (2, "", 1), (3, "", 1), (4, long, 1)]:
        want = np.array(library.encode(text, add_special_tokens=False).ids + [1], "<u4")
        own = [r for r in got if r["doc_id"] == doc_id]
        assert sum(r["length"] for r in own) == copies * len(want) and {r["doc_tokens"] for r in own} == {len(want)}
        assert all(r["ids"] == want[r["start"]:r["start"] + r["length"]].tobytes() for r in own)


def test_empty_table_and_bad_length(spark):
    from colshare.llm.packing import read_sequences, write_sequences
    from colshare.session import new_work_dir

    docs, path = spark.createDataFrame([], "doc_id long, text string"), new_work_dir(spark, "sequences")
    write_sequences(docs, path, definition(), end=1)
    assert read_sequences(spark, path).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        write_sequences(docs, path, definition(), end=1, longest=1000)
