"""Packing into fixed windows by least squares.  All texts and token lists are made up for the tests."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratum.llm import packing, window_packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def windows_of(spark, lengths, window):
    """Pack one piece of each length and rebuild the windows from the result."""
    rows = [(n, 5, size, np.arange(size, dtype="<u4").tobytes(), "own") for n, size in enumerate(lengths)]
    schema = "doc_id long, start long, length long, ids binary, offset string"
    packed = window_packing.pack_windows(spark.createDataFrame(rows, schema), window).collect()
    windows, documents = {}, {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        ids = np.frombuffer(r["ids"], "<u4")
        assert r["offset"] == windows.get(r["sequence_id"], 0) and len(ids) == r["length"] > 0
        windows[r["sequence_id"]] = r["offset"] + r["length"]
        documents.setdefault(r["doc_id"], []).append((r["start"] - 5, ids))
    for n, size in enumerate(lengths):
        parts = sorted(documents.pop(n), key=lambda part: part[0])
        assert np.array_equal(np.concatenate([ids for _, ids in parts]), np.arange(size))
        assert [start for start, _ in parts] == [int(ids[0]) for _, ids in parts]
    assert not documents
    return windows, len(packed) - len(lengths)


@pytest.mark.parametrize("lengths, cuts", [([], 0), ([3], 0), ([16] * 3, 0), ([8, 5, 3, 10, 6], 0), ([11] * 9, 6), ([1] * 40, 0)])
def test_all_windows_but_the_last_are_full(spark, lengths, cuts):
    windows, cut = windows_of(spark, lengths, 16)
    assert cut == cuts
    assert sorted(windows) == [*range(-(-sum(lengths) // 16))]
    assert all(windows[n] == 16 for n in range(len(windows) - 1))


def test_mixed_lengths_are_rarely_cut(spark):
    lengths = np.random.default_rng(1).integers(1, 40, 3000).tolist()
    windows, cut = windows_of(spark, lengths, 64)
    assert len(windows) == -(-sum(lengths) // 64) and cut < 10


def test_repeat_counts_are_those_that_made_the_histogram():
    made = {(10, 4, 2): 700, (9, 7): 500, (8, 8): 300}
    histogram = np.zeros(17)
    for lengths, times in made.items():
        for length, n in Counter(lengths).items():
            histogram[length] += n * times
    fillings = window_packing.exact_fillings(histogram, 16)
    times = window_packing.repeat_counts(fillings, histogram)
    assert (fillings.sum(axis=0) == 16).all() and (times >= 0).all()
    used = sum(np.bincount(row, times, minlength=17) for row in fillings)
    assert np.abs(used - histogram)[1:].max() < 1


def test_documents_of_any_text_come_back_from_their_windows(spark):
    texts = [None, "", "one", "two words", " ".join(f"word{n}" for n in range(2000)), "same text", "same text", " " * 1_500_000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string")
    packed = window_packing.pack_windows(packing.tokenized_pieces(docs, PATH, capacity=1024)).collect()
    tokenizer = Tokenizer.from_file(PATH)
    for n, text in enumerate(texts):
        own = sorted((r["start"], r["ids"], r["doc_tokens"]) for r in packed if r["doc_id"] == n)
        ids = np.frombuffer(b"".join(part for _, part, _ in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own[0][2] == len(ids)


def test_a_line_break_run_is_encoded_as_the_library_does():
    text = "a" + "\n" * 2_000_000 + "b"
    expected = Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, PATH).tolist() == expected
