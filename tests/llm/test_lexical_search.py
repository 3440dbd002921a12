"""Ranked lexical search against a plain scorer.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from stratum.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {n: n + 32 for n in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(CAPITALS)))


def brute_force(documents, items, wanted=10):
    held = [(doc, own) for doc, text in documents if (own := terms(text))]
    total = sum(own.total() for _, own in held)
    holders = Counter(term for _, own in held for term in own)
    ranked = []
    for item, text in items:
        found = []
        for doc, own in held:
            scale = 25 + 75 * own.total() * len(held) // total
            score = sum(
                n * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[term] + 1)))
                * (10**9 * own[term] // (1000 * own[term] + 8 * scale))
                for term, n in terms(text).items()
            )
            found += [(-score, doc is None, doc)] if score else []
        ranked += [(item, n + 1, x[2], -x[0]) for n, x in enumerate(sorted(found, key=lambda x: (x[:2], x[2] or 0))[:wanted])]
    return sorted(ranked, key=str)


def test_rankings_equal_a_plain_scorer(spark):
    """Word frequencies fall steeply, texts are of very different lengths, and some come many times."""
    draw = random.Random(4)
    words = [f"w{n}" for n in range(400)] + ["Straße", "日本", "42"]
    weights = [1 / (n + 1) for n in range(len(words))]
    text = lambda size: " ".join(draw.choices(words, weights, k=size))
    texts = [text(draw.choice([1, 5, 40, 40, 300])) for _ in range(600)] + [text(60)] * 200 + [text(20_000), None, "", " .,\n", "ÉTÉ été w1 W1"]
    documents = [*enumerate(texts), (None, "w300 w301 unseen"), (3, texts[3])]
    items = [(n, text(draw.choice([1, 3, 30]))) for n in range(40)] + [(90, None), (91, "..."), (92, "absent"), (93, "ÉTÉ"), (None, "w5 w5 unseen")]
    docs = spark.createDataFrame([(*row, "own") for row in documents], "doc_id long, text string, ids string").repartition(3)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    index = lexical_search.stored_index(docs)
    for at_once in (10_000, 50):
        found = lexical_search.best_documents(index, queries, terms=at_once).collect()
        assert sorted(map(tuple, found), key=str) == brute_force(documents, items)


def test_bounds_hold_and_exclude_documents():
    draw = random.Random(5)
    words = [f"w{n}" for n in range(3000)]
    known = lexical_search._Terms()
    held = [lexical_search.term_counts(" ".join(draw.choices(words, k=100)), known) for _ in range(64)]
    holders = Counter(h for hashes, _ in held for h in hashes.tolist())
    queries = lexical_search._Queries([" ".join(draw.sample(words, 20)) for _ in range(30)], holders, 64, 6400)
    row = {
        "sizes": [len(hashes) for hashes, _ in held],
        "hashes": np.concatenate([hashes for hashes, _ in held]).tobytes(),
        "counts": np.concatenate([counts for _, counts in held]).astype(np.int32).tobytes(),
        "signature": lexical_search._signature(held, 1024),
        "width": 1024,
    }
    everything = {(q, d): s for part in lexical_search._block_scores(row, queries, np.zeros(30)) for q, d, s in zip(*map(list, part))}
    least = np.full(30, sorted(everything.values())[-50])
    rescored = {(q, d): s for part in lexical_search._block_scores(row, queries, least) for q, d, s in zip(*map(list, part))}
    assert len(everything) == 30 * 64 and len(rescored) < len(everything) / 4
    assert {pair for pair, score in everything.items() if score >= least[0]} <= set(rescored)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    full, empty = lexical_search.stored_index(docs), lexical_search.stored_index(docs.limit(0))
    assert lexical_search.best_documents(full, items.limit(0)).collect() == []
    assert lexical_search.best_documents(empty, items).collect() == []
