"""Every training-data operator against a plain version of itself, on small odd tables.

All texts, credentials and vectors here are made up for the tests.
"""

import datetime as dt
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratum.llm import (
    co_training, components, fertility, line_dedup, packing, queries, secrets, sharding, simhash, texts, top_k, url_lists, word_bpe,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, shard string, slot string, "
    "size string, secrets string, quality string, dropped_lines string, id string, key string, `a.b` string"
)
LONG = " ".join(f"word{n % 977}x{n}" for n in range(30_000))
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed, words=80, per_line=12):
    draw = random.Random(seed)
    made = [draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(words)]
    return "\n".join(" ".join(made[n : n + per_line]) for n in range(0, words, per_line))


TEXTS = [None, "", "  \n ", prose(1), prose(1), prose(1) + " more", prose(2) + "\n" + prose(1), LONG, "Ünïcode 日本 <|endoftext|> x", "one"]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, copies, a long text, a repeated row, a NULL id, and columns with the operators' own names."""
    rows = [(n, text, "en", None, None, *["own"] * 10) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, prose(3), None, "s", 1, *["own"] * 10)], SCHEMA)


OPERATORS = {
    "near_duplicates": simhash.near_duplicates,
    "shard_by_bytes": lambda docs: sharding.shard_by_bytes(docs, shards=3),
    "drop_repeated_runs": line_dedup.drop_repeated_runs,
    "redact": lambda docs: secrets.redact(secrets.find_secrets(docs)),
    "judge_quality": lambda docs: fertility.judge_quality(docs, f"{TOKENIZERS}/piece_bpe_32k.model"),
    "encode": lambda docs: docs.withColumn("tokens", word_bpe.encode_column(F.col("text"), f"{TOKENIZERS}/word_bpe_49k.json")),
    "score_quality": lambda docs: co_training.score_quality(docs, None),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables_keep_every_row(odd, name):
    assert len(OPERATORS[name](odd).collect()) == 12
    assert OPERATORS[name](odd.limit(0)).collect() == []


def components_of(fingerprints):
    """Brute force: the smallest id that each document reaches."""
    group = {n: n for n in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, x in fingerprints.items():
            for b, y in fingerprints.items():
                if (x ^ y).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    expected = components_of({n: f for n, (f, _) in found.items()})
    assert {n: c for n, (_, c) in found.items()} == expected


@pytest.mark.parametrize("block", [4, 32_768])
def test_dense_and_chained_fingerprints_link(spark, block):
    draw = random.Random(5)
    base = draw.getrandbits(64)
    prints = {base, 0, *(draw.getrandbits(64) for _ in range(60))}
    prints |= {base ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(80)}
    prints |= {base ^ ((1 << 3 * n) - 1) for n in range(1, 20)}
    numbered = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(simhash._signed(f),) for f in numbered.values()], "fingerprint long")
    roots = {r["vertex"]: r["root"] for r in components.connected_components(simhash.fingerprint_links(table, 3, block)).collect()}
    groups = components_of(numbered)
    root = {n: roots.get(simhash._signed(f), simhash._signed(f)) for n, f in numbered.items()}
    assert len(set(root.values())) == len(set(groups.values())) == len({(root[n], groups[n]) for n in numbered})


def test_any_three_bits_are_blanked_by_a_mask():
    masks = simhash.covering_masks(3)
    draw = random.Random(1)
    for _ in range(3000):
        bits = sum(1 << b for b in draw.sample(range(64), 3))
        assert any(not mask & bits for mask in masks)


def test_shards_are_even_and_slots_gapless_with_a_hot_text(spark):
    rows = [(n, "same text" if n % 3 == 0 else prose(n, 5 + n % 20)) for n in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.shard_by_bytes(docs, shards=7, cell_bytes=2000).select("shard", "slot", "size").toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])


def dropped_by_brute_force(rows, least):
    seen, dropped = set(), {}
    for n, text in rows:
        lines = [(at, line.strip(" "), len(line.encode().split())) for at, line in enumerate(text.split("\n"))]
        lines, gone = [x for x in lines if x[2]], set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(x[2] for x in lines[a:b]) >= least:
                    run = tuple(x[1] for x in lines[a:b])
                    if run in seen:
                        gone |= {*range(lines[a][0], lines[b - 1][0] + 1)}
                    seen.add(run)
        dropped[n] = sorted(gone)
    return dropped


def test_line_runs_equal_brute_force(spark):
    draw = random.Random(3)
    lines = [" ".join(draw.choices(WORDS, k=draw.randrange(1, 9))) for _ in range(14)] + ["", "  "]
    rows = [(n, "\n".join(draw.choices(lines, k=draw.randrange(1, 25)))) for n in range(60)]
    rows += [(60 + n, rows[n][1] + "\n" + rows[n + 1][1]) for n in range(20)]
    found = line_dedup.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_words=12).collect()
    expected = dropped_by_brute_force(rows, 12)
    assert {r["doc_id"]: r["dropped_lines"] for r in found} == expected
    source = dict(rows)
    for r in found:
        kept = [line for at, line in enumerate(source[r["doc_id"]].split("\n")) if at not in expected[r["doc_id"]]]
        assert r["text"] == "\n".join(kept)


ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def test_strong_secrets_equal_plain_regular_expressions(spark):
    parts = ["password", ": ", "=", '"', "token", " ", "é日", "abcdef", "API_KEY", "x9", "AKIA", "Z" * 15, "a1" * 12, "\n", "secret="]
    draw = random.Random(9)
    rows = [(n, "".join(draw.choices(parts, k=30))) for n in range(300)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    for r in found.collect():
        expected = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, r["text"]) if len(m[1]) >= 6]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", r["text"]) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", r["text"]) if len(m[0]) >= 24]
        strong = [(s["start"], secrets.KINDS.index(s["kind"]), s["end"]) for s in r["secrets"] if s["kind"] in secrets.STRONG]
        assert strong == sorted(expected)


def test_weak_parts_need_their_complement_in_scope(spark):
    key, part, host = "AKIA" + "Q7" * 8, "wJalr/K7MDENG+" + "bPxR" * 6 + "Zq", "https://store.example.com/bucket"
    rows = [(1, f"{key} {part} {host}"), (2, f"see {part} and {host}"), (3, f"{key} {'.' * 400} {part}"), (4, f"login: bob {part}")]
    found = secrets.redact(secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))).orderBy("doc_id").collect()
    kinds = [[s["kind"] for s in r["secrets"]] for r in found]
    assert kinds == [["access", "secret", "endpoint"], [], ["access"], ["account", "secret"]]
    assert found[0]["text"] == "[REDACTED] [REDACTED] [REDACTED]" and found[1]["text"] == rows[1][1]


def test_word_bpe_equals_the_tokenizers_library(odd, spark, sf0001):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library, own = Tokenizer.from_file(path), word_bpe.WordBpe(path)
    rows = [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    rows += [t or "" for t in TEXTS] + ["ΑΣ ΣΑΣ İ Ⅷ", "don't WE'LL 'S", "ha" * 900, "\x1ca\x1eb\x85c", "é 👍🏽", "a<|startoftext|>B"]
    for text, ids in zip(rows, own.encode(rows)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_quality_counts():
    text = "a b c d e f\na b c d e f\n#x <y>\n\n"
    assert fertility.counts(text) == (14, 17, 3, 1, 12)
    assert fertility.repeated_words(b"x x x x x x".split()) == 6
    assert "".join(texts.pieces(LONG, 1000)) == LONG


def test_quality_keeps_clean_documents_and_rejects_noise(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    verdicts = queries.quality_verdicts(spark, sf001).where("not base_failed").join(labels, "doc_id")
    shares = {r["quality"]: r["share"] for r in verdicts.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.1


def test_quality_rejects_fragments_in_every_language(spark):
    """Made-up noise: pieces of real words split by bars, or with symbols after each."""
    pieces = {"en": "tion ing the er and", "de": "ung lich der sch und", "fr": "eaux tion les ment une", "es": "ción mente los ado una"}
    draw = random.Random(4)
    rows = []
    for language, parts in pieces.items():
        words = ["".join(draw.choices(parts.split(), k=draw.randrange(3, 6))) for _ in range(300)]
        rows += [(" | ".join(words), language), (" ".join(word + draw.choice(["###", "$$$", "%%%"]) for word in words), language)]
    judged = fertility.judge_quality(spark.createDataFrame(rows, "text string, lang string"), f"{TOKENIZERS}/piece_bpe_32k.model")
    assert [(r["base_failed"], r["kept"]) for r in judged.select("quality.*").collect()] == [(False, False)] * 8


def test_packing_is_gapless_complete_and_tight(odd):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    packed = packing.pack(packing.tokenized_pieces(odd, path, capacity=64), capacity=64).toPandas()
    library = Tokenizer.from_file(path)
    for doc, text in enumerate(TEXTS):
        own = packed[packed.doc_id == doc].sort_values(["piece", "sequence_id"]).drop_duplicates("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4")
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    ordered = packed.sort_values(["sequence_id", "offset"])
    for _, own in ordered.groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 64
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 64) + 1
    assert packing.pack(packing.tokenized_pieces(odd.limit(0), path)).collect() == []


def test_common_lengths_are_ranked_in_cells(spark):
    pieces = spark.range(20_000).select("id", F.when(F.col("id") % 4 == 0, 3).otherwise(5).cast("long").alias("length"))
    packed = packing.pack(pieces, capacity=8).toPandas()
    assert not packed.duplicated(["sequence_id", "offset"]).any()
    assert packed.groupby("sequence_id").length.sum().max() <= 8 and packed.sequence_id.nunique() == 15_000


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(n, [float(x) for x in draw.normal(size=20) * (1 + n % 5)]) for n in range(400)]
    rows += [(400 + n, rows[7][1]) for n in range(100)]
    bad = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] * 20), (None, rows[0][1])]
    vectors = top_k.quantized(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>"))
    found = top_k.largest_products(vectors, F.col("id") % 10 == 0, group_rows=64).toPandas()
    whole = np.floor(256 * np.array([x for _, x in rows], np.float32).astype(float)).astype(int)
    for query in range(0, 500, 10):
        scores = whole @ whole[query]
        best = [n for n in np.lexsort((np.arange(500), -scores)) if n != query][:5]
        own = found[found.query_id == query].sort_values("rank")
        assert own.vec_id.tolist() == best and own.score.tolist() == scores[best].tolist()
    assert top_k.largest_products(vectors.limit(0), F.lit(True)).collect() == []
    assert len(top_k.largest_products(vectors.where("id < 3"), F.lit(True)).collect()) == 6


@pytest.mark.parametrize("group_rows", [16, 8192])
def test_repeated_ids_take_one_rank(spark, group_rows):
    """Rows come up to six times, and some ids have several vectors."""
    draw = np.random.default_rng(3)
    rows = [(n % 60, [float(x) for x in draw.integers(-9, 9, 20)]) for n in range(90)]
    rows += [rows[0]] * 5 + [rows[10]] * 2 + [rows[33]] * 5
    rows += [(41, [20.0 * x for x in rows[0][1]][:n]) for n in range(12, 20)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = top_k.largest_products(table, F.col("id") % 10 == 0, group_rows=group_rows).toPandas()
    padded = [(n, np.array(x + [0.0] * (20 - len(x)))) for n, x in rows]
    for query in range(0, 60, 10):
        scores = {}
        for n, x in padded:
            for m, y in padded:
                if n == query != m:
                    scores[m] = max(scores.get(m, -np.inf), x @ y)
        best = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:5]
        own = found[found.query_id == query].sort_values("rank")
        assert [*zip(own.vec_id, own.score)] == best and own["rank"].tolist() == [1, 2, 3, 4, 5]


def test_url_lists_apply_as_of_the_fetch(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("spam", "Bad.example", True, day(5)), ("spam", "bad.example", False, day(9)), ("spam", "ok.example/shop", True, day(2)),
               ("spam", "tie.example", True, day(3)), ("spam", "tie.example", False, day(3)), (None, "x.example", True, day(1))]
    visits = [(1, "http://www.BAD.example:80/a?b", day(4), "own"), (2, "http://www.bad.example/", day(5), "own"), (3, "https://bad.example", day(9), "own"),
              (4, "http://u@ok.example/shop/1#top", day(20), "own"), (5, "http://ok.example/shopping", day(20), "own"), (6, "http://notbad.example/", day(6), "own"),
              (7, None, day(6), "own"), (8, "http://tie.example/", day(6), "own"), (2, "http://www.bad.example/", day(5), "own")]
    found = url_lists.match_url_lists(
        spark.createDataFrame(visits, "page_id long, url string, fetched_at timestamp, matches string"),
        spark.createDataFrame(entries, "list_name string, pattern string, listed boolean, changed_at timestamp"),
    ).collect()
    assert sorted(r["page_id"] for r in found if r["matches"]) == [2, 2, 4] and len(found) == 9


def test_co_training_scores_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    train, held_out = labels.where("doc_id % 3 != 0"), labels.where("doc_id % 3 = 0")
    model = co_training.fit_quality_model(co_training.draw_examples(docs, train), docs)
    scored = co_training.score_quality(docs, model).join(held_out.withColumnRenamed("quality", "label"), "doc_id")
    right = scored.agg(F.avg((F.col("kept").cast("int") == F.col("label")).cast("int"))).first()[0]
    assert right > 0.93
    assert co_training.fit_quality_model([("text", None, None, 1)]) is None


def test_an_id_gives_one_example_however_often_it_comes(spark):
    rows = [(1, prose(n), "en", "s") for n in range(50)] + [(2, prose(60), None, None), (3, prose(61), "en", "s")]
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id long, quality int")
    examples = co_training.draw_examples(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), labels)
    assert [label for *_, label in examples] == [1, 0]


def test_every_unlabelled_document_is_scored_in_training(spark):
    """The surest document is found wherever it stands, and its copies count once."""
    rows = [(prose(n, 20), "en", "s") for n in range(7000)] + [(prose(1, 4000), "en", "s")] * 3
    pool = co_training.document_views(spark.createDataFrame(rows, "text string, lang string, source string").repartition(5))
    width = [co_training.content_features("").size, co_training.page_features("", None, None).size]
    by_length = [co_training.Line(np.zeros(w), np.ones(w), np.append(np.eye(w)[at], -c)) for w, at, c in zip(width, (-1, -6), (0.0, 0.0))]
    by_length = [line._replace(weights=100 * line.weights) for line in by_length]
    found = co_training.surest_documents(pool, by_length, [np.empty(0, np.int64)] * 2, 2, 0.95)
    key = co_training.document_key(*rows[-1])
    assert sorted((view, label) for view, label, *_ in found) == [(0, 1), (0, 1), (1, 1), (1, 1)]
    assert [x[2] for x in found].count(key) == 2


def test_digests_follow_from_the_tokens(spark, sf0001):
    row = queries.word_bpe_digests(spark, sf0001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").where(F.col("doc_id") == row["doc_id"]).first()["text"]
    ids = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json").encode(text, add_special_tokens=False).ids
    assert row["n_tokens"] == len(ids) and row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_encoding_takes_time_in_proportion_to_a_word():
    """Counts the characters that lookups copy, not seconds."""

    class Counted(str):
        copied = 0

        def __getitem__(self, part):
            found = str.__getitem__(self, part)
            Counted.copied += len(found)
            return found

    bpe = word_bpe.WordBpe(f"{TOKENIZERS}/word_bpe_49k.json")
    bpe._propose(Counted("abcdefgh" * 2000))
    assert Counted.copied < 200 * 16_000


def test_documents_with_many_secrets_are_masked_whole(spark):
    """Made-up passwords, more than fit in one block, some within longer spans."""
    lines = [f"password: made_up_{n} and" + (" token=AKIA" + "Q7" * 12 if n % 100 == 0 else "") for n in range(1000)]
    text = "é\n" + "\n".join(lines) + "\nend"
    found = secrets.find_secrets(spark.createDataFrame([(text,)], "text string"))
    expected = re.sub("password: made_up_[0-9]+|token=AKIA[A-Z0-9]+", "[REDACTED]", text)
    assert secrets.redact(found).first()["text"] == expected


def test_short_texts_and_scripts_are_judged_whole():
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    kept = lambda text, language: fertility._within_band(language, text, *fertility.fertility(text, path))
    assert kept("The committee will meet again on Monday to talk about the new library.", "en")
    assert not kept("aa " * 40, "en") and not kept("zqxj vkqz xxkq jqzv wqkx zzvq kxqj qvzk jxqz vqkz qqzx", "en")
    assert fertility.is_latin("a" * 60 + "ж" * 50) and not fertility.is_latin("a" * 50 + "ж" * 60) and fertility.is_latin("12")


def test_capitals_count_over_the_whole_text():
    for size in (1999, 3999, 4001):
        assert co_training.content_features("A" * size)[co_training.ENDINGS + 4] == 1
    assert co_training.content_features("a" * 5000 + "B" * 5000)[co_training.ENDINGS + 4] == 0.5
