"""Token alignment against a plain version.  All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stratum.llm import token_alignment
from stratum.llm.word_bpe import byte_alphabet

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def prose(seed, words):
    draw = random.Random(seed)
    parts = ["hello", "tokenization", "naïve", "日本語の", "文字。", "x1,y2", "don't", "  ", "\n\n", "🙂", "été;", "<|endoftext|>", "<s>"]
    return " ".join(draw.choice(parts) + str(draw.randrange(30)) * draw.randrange(2) for _ in range(words))


def brute_force(texts):
    """A row of counts and a digest for each text, pair by pair of tokens."""
    a_model, b_model = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    to_byte = {c: b for b, c in byte_alphabet().items()}
    spans = lambda ids, sizes: [(i, sum(sizes[:n]), sum(sizes[: n + 1])) for n, i in enumerate(ids)]
    rows, linked = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = a_model.encode(whole.decode(), add_special_tokens=False).ids, b_model.encode(text or "")
        a_bytes = [bytes(map(to_byte.__getitem__, a_model.id_to_token(n))) for n in a]
        names = [b_model.id_to_piece(n) for n in b]
        b_bytes = [bytes([int(x[3:5], 16)]) if b_model.is_byte(n) else x.replace("▁", " ").encode() for n, x in zip(b, names)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append((0, 0, 0, 0, ""))
            linked.append([])
            continue
        a, b = spans(a, [*map(len, a_bytes)]), spans(b, [*map(len, b_bytes)])
        links = [(i, j) for i, low, high in a for j, start, end in b if low < end and start < high]
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        inside = lambda own, low, high: ",".join(str(i) for i, start, end in own if low <= start and end <= high)
        groups = ";".join(f"{inside(a, *x)}|{inside(b, *x)}" for x in zip([0, *ends], ends))
        rows.append((len(a), len(b), len(ends), len(links), hashlib.sha256(groups.encode()).hexdigest()))
        linked.append(links)
    counts = Counter(pair for links in linked for pair in set(links))
    highest = {}
    for (i, _), n in counts.items():
        highest[i] = max(n, highest.get(i, 0))
    sums = [(sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links)) for links in linked]
    return [(*row[:4], *own, row[4]) for row, own in zip(rows, sums)]


@pytest.mark.parametrize("size", [1 << 16, 200, 31])
def test_alignment_equals_brute_force_however_documents_are_cut(spark, size):
    """Small ranges send most documents through the tree of fragments."""
    texts = [prose(n, 1 + 7 * n) for n in range(12)]
    texts += [texts[5], texts[5], None, "", " ", "a ", "▁", "word ▁ " * 60, "漢字" * 120, "語、" * 90 + " end", "a" * 300, "\n" * 250, "one"]
    rows = [(n, text, "own") for n, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3], (None, "no id", "own")], "doc_id long, text string, batch string")
    found = token_alignment.align_tokens(docs, *PATHS, range_size=size).collect()
    expected = brute_force([*texts, texts[3], "no id"])
    ids = [*range(len(texts)), 3, None]
    assert sorted(map(tuple, found), key=str) == sorted(((n, *row) for n, row in zip(ids, expected)), key=str)
    assert token_alignment.align_tokens(docs.limit(0), *PATHS).collect() == []


def test_fragments_compose_in_any_order():
    pair = token_alignment.tokenizer_pair(*PATHS)
    for seed in range(5):
        ranges = [*token_alignment.cut_ranges(prose(seed, 60), 40)]
        parts = [token_alignment._fragment(*part, pair) for part in ranges]
        left = reduce(lambda x, y: x.then(y, pair), parts)
        right = reduce(lambda y, x: x.then(y, pair), reversed(parts))
        whole = token_alignment._fragment(*next(token_alignment.cut_ranges(prose(seed, 60), 1 << 16)), pair)
        assert len(parts) > 5
        for other in (left, right):
            assert other.closed.text == whole.closed.text and other.prefix.a.tolist() == whole.prefix.a.tolist()
            assert other.closed.times.tolist() == whole.closed.times.tolist() and not other.suffix.a.size
