"""Alignment of the tokens that two tokenizers make of the same texts.

Both token streams cover the same bytes.  Places where tokens of both end cut the
text into groups, and tokens of the two streams that share bytes are linked.

Long documents are cut into byte ranges, which tasks encode independently.  The
two tokenizers can be cut safely at different places, so a range gives a
fragment: an open prefix up to the first common end, closed groups, and an open
suffix after the last common end.  Fragments compose associatively, and are
reduced in a tree, a few neighbours at a time.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.packing import byte_encoding, token_ids
from stratum.session import new_run_folder

#: Neighbouring fragments that are composed at a time.
FAN = 8
#: Characters and documents that are linked at a time.
BATCH, BATCH_DOCUMENTS = 1 << 20, 1 << 12
#: A pair of linked ids is one number: A's id lies above this many bits.
B_BITS = 20

#: Where the byte-level tokenizer splits a text before it merges anything.
BYTE_CUT = re.compile(r"(?<=\S) (?=\S)|(?<=[^\W\d_])(?=[,.;:!?。，、])")
#: The pieces' model joins no other character with a space after it.
PIECE_CUT = re.compile(r"(?<=[^ ▁]) (?=.)", re.DOTALL)
NOTHING = np.empty(0, np.int64)


class TokenizerPair:
    """A byte-level BPE file (A) and a model of pieces (B), with the bytes of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        self.byte_path = byte_path
        encoding = byte_encoding(byte_path)
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_sizes = np.array([len(encoding.decode_single_token_bytes(n)) for n in range(encoding.n_vocab)])
        names = [self.model.id_to_piece(n) for n in range(self.model.vocab_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(n) else name.replace("▁", " ").encode()
            for n, name in enumerate(names)
        ]
        self.b_sizes = np.array([*map(len, self.b_bytes)])
        #: Every id as text with the mark that follows it within a group, then with the one at its end.
        self.a_marked, self.b_marked = (
            np.array([f"{n}{mark}" for mark in marks for n in range(size)], object)
            for marks, size in ((",|", encoding.n_vocab), (",;", len(names)))
        )

    def encode_a(self, text: str) -> np.ndarray:
        return token_ids(text, self.byte_path, special=False).astype(np.int64)

    def encode_b(self, texts: list[str]) -> list[np.ndarray | None]:
        """Ids of each text with a space before it; None where its bytes don't come back."""
        return [
            np.array(ids, np.int64) if b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + text.encode() else None
            for text, ids in zip(texts, self.model.encode(texts, num_threads=1))
        ]


@lru_cache(maxsize=1)
def tokenizer_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    return TokenizerPair(byte_path, piece_path)


@dataclass
class Tokens:
    """Ids of both streams over one stretch of text, and the places where their tokens end."""

    a: np.ndarray = field(default_factory=lambda: NOTHING)
    a_ends: np.ndarray = field(default_factory=lambda: NOTHING)
    b: np.ndarray = field(default_factory=lambda: NOTHING)
    b_ends: np.ndarray = field(default_factory=lambda: NOTHING)

    def __add__(self, other: Tokens) -> Tokens:
        pairs = ((self.a, other.a), (self.a_ends, other.a_ends), (self.b, other.b), (self.b_ends, other.b_ends))
        return Tokens(*map(np.concatenate, pairs))

    def common_ends(self) -> np.ndarray:
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)

    def between(self, low: int, high: int) -> Tokens:
        """The tokens that end after ``low`` and not after ``high``."""
        a, b = (slice(*np.searchsorted(ends, [low, high], side="right")) for ends in (self.a_ends, self.b_ends))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The pair of ids of each link, and where the bytes that they share end.

        Between two neighbouring ends of either stream lies one token of each.
        """
        ends = np.concatenate([self.a_ends, self.b_ends])
        ends.sort(kind="stable")
        ends = ends[np.diff(ends, prepend=-1) > 0]
        a, b = self.a[np.searchsorted(self.a_ends, ends)], self.b[np.searchsorted(self.b_ends, ends)]
        return a << B_BITS | b, ends

    def spelled(self, common: np.ndarray, pair: TokenizerPair) -> np.ndarray:
        """Ids as text, group by group, each with the mark that follows it."""
        a_group, b_group = np.searchsorted(common, self.a_ends), np.searchsorted(common, self.b_ends)
        a_last, b_last = common[a_group] == self.a_ends, common[b_group] == self.b_ends
        out = np.empty(self.a.size + self.b.size, object)
        out[np.arange(self.a.size) + np.searchsorted(b_group, a_group)] = pair.a_marked[self.a + a_last * pair.a_sizes.size]
        out[np.arange(self.b.size) + np.searchsorted(a_group, b_group, "right")] = pair.b_marked[self.b + b_last * pair.b_sizes.size]
        return out


@dataclass
class Closed:
    """What whole groups amount to: counts, links by pair, and the groups as text."""

    tokens: np.ndarray
    pairs: np.ndarray
    times: np.ndarray
    text: str

    @classmethod
    def of(cls, tokens: Tokens, pair: TokenizerPair) -> Closed:
        """Groups from tokens that begin and end at common ends."""
        common = tokens.common_ends()
        pairs, times = np.unique(tokens.links()[0], return_counts=True)
        text = "".join(tokens.spelled(common, pair)) if common.size else ""
        return cls(np.array([tokens.a.size, tokens.b.size, common.size]), pairs, times, text)

    def __add__(self, other: Closed) -> Closed:
        pairs, place = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.zeros(pairs.size, np.int64)
        np.add.at(times, place, np.concatenate([self.times, other.times]))
        return Closed(self.tokens + other.tokens, pairs, times, self.text + other.text)


@dataclass
class Fragment:
    """Tokens up to the first common end, the groups after it, and the tokens after the last one.

    Without a common end ``closed`` is None and all tokens are in ``suffix``.
    """

    prefix: Tokens
    closed: Closed | None
    suffix: Tokens

    @classmethod
    def of(cls, tokens: Tokens, pair: TokenizerPair) -> Fragment:
        common = tokens.common_ends()
        if not common.size:
            return cls(Tokens(), None, tokens)
        first, last, far = int(common[0]), int(common[-1]), np.iinfo(np.int64).max
        return cls(tokens.between(-1, first), Closed.of(tokens.between(first, last), pair), tokens.between(last, far))

    def then(self, other: Fragment, pair: TokenizerPair) -> Fragment:
        """This fragment and the one that follows it in the text, as one."""
        middle = Fragment.of(self.suffix + (other.suffix if other.closed is None else other.prefix), pair)
        if middle.closed is None:
            return Fragment(self.prefix, self.closed, middle.suffix)
        prefix, closed = middle.prefix, middle.closed
        if self.closed is not None:
            prefix, closed = self.prefix, self.closed + Closed.of(middle.prefix, pair) + closed
        if other.closed is None:
            return Fragment(prefix, closed, middle.suffix)
        return Fragment(prefix, closed + other.closed, other.suffix)


def cut_ranges(text: str, size: int) -> Iterator[tuple[str, int, str, int]]:
    """Ranges of a text with a space before it, for both tokenizers.

    Each is a text and its first byte's place, twice: for A as it is, for B
    without its first space.  Both begin at the first safe place after the same
    number of characters, so one may be empty where the other is not.
    """
    whole = " " + text
    cuts = [[0], [0]]
    for at in range(size, len(whole), size):
        for own, pattern in zip(cuts, (BYTE_CUT, PIECE_CUT)):
            found = None if own[-1] > at else pattern.search(whole, at)
            own.append(own[-1] if own[-1] > at else found.start() if found else len(whole))
    places = [0, 0]
    for a, b, a_end, b_end in zip(*cuts, *([*own[1:], len(whole)] for own in cuts)):
        a_text, b_text = whole[a:a_end], whole[b:b_end]
        yield a_text, places[0], b_text[1:], places[1]
        places = [places[0] + len(a_text.encode()), places[1] + len(b_text.encode())]


def _fragment(a_text: str, a_start: int, b_text: str, b_start: int, pair: TokenizerPair) -> Fragment | None:
    """The fragment of one range, or None where the bytes of B differ."""
    a, b = pair.encode_a(a_text), pair.encode_b([b_text])[0] if b_text else NOTHING
    if b is None:
        return None
    tokens = Tokens(a, a_start + np.cumsum(pair.a_sizes[a]), b, b_start + np.cumsum(pair.b_sizes[b]))
    return Fragment.of(tokens, pair)


def _linked_documents(
    batch: int, docs: pa.Array, counts: np.ndarray, digests: list[str], pairs: np.ndarray, doc: np.ndarray, times: np.ndarray
) -> pa.RecordBatch:
    """One row for several documents and their links.

    ``pairs`` are in order, each as often as documents hold it; ``doc`` and
    ``times`` say which documents and how often.
    """
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    row = {
        "batch": (batch, pa.int64()),
        "docs": (docs, pa.list_(docs.type)),
        **{name: (own, longs) for name, own in zip(("n_a", "n_b", "n_groups", "n_links"), counts.T)},
        "groups_sha256": (digests, pa.list_(pa.string())),
        "pairs": (pairs[first], longs),
        "holders": (np.diff(first, append=pairs.size), ints),
        "doc": (doc, pa.list_(pa.int16())),
        "times": (times, ints),
    }
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays([0, len(value)], pa.array(value, kind.value_type)) if pa.types.is_list(kind) else pa.array([value], kind)
         for value, kind in row.values()],
        [*row],
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text[:-1].encode()).hexdigest() if text else ""


def _link_batch(batch: int, docs: pa.Array, texts: list[str], pair: TokenizerPair) -> pa.RecordBatch:
    """Link short documents, with their texts laid end to end."""
    pieces = pair.encode_b(texts)
    held = [n for n, (text, ids) in enumerate(zip(texts, pieces)) if text and ids is not None]
    counts, digests = np.zeros((len(texts), 4), np.int64), [""] * len(texts)
    if not held:
        return _linked_documents(batch, docs, counts, digests, NOTHING, NOTHING, NOTHING)
    a, b = [pair.encode_a(" " + texts[n]) for n in held], [pieces[n] for n in held]
    counts[held, 0], counts[held, 1] = [*map(len, a)], [*map(len, b)]
    a_all, b_all = np.concatenate(a), np.concatenate(b)
    tokens = Tokens(a_all, np.cumsum(pair.a_sizes[a_all]), b_all, np.cumsum(pair.b_sizes[b_all]))
    borders = tokens.a_ends[np.cumsum(counts[held, 0]) - 1]
    common = tokens.common_ends()
    pairs, ends = tokens.links()
    for column, places in ((2, common), (3, ends)):
        counts[held, column] = np.diff(np.searchsorted(places, borders, "right"), prepend=0)
    spelled, at = tokens.spelled(common, pair), 0
    for n in held:
        until = at + counts[n, 0] + counts[n, 1]
        digests[n] = _sha256("".join(spelled[at:until]))
        at = until
    keys = pairs * BATCH_DOCUMENTS + np.array(held)[np.searchsorted(borders, ends)]
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    own = keys[first]
    times = np.diff(first, append=keys.size)
    return _linked_documents(batch, docs, counts, digests, own // BATCH_DOCUMENTS, own % BATCH_DOCUMENTS, times)


def _batches(texts: list[str]) -> Iterator[slice]:
    """Stretches of neighbouring texts with about BATCH characters."""
    start, size = 0, 0
    for n, text in enumerate(texts):
        size += len(text)
        if size >= BATCH or n + 1 - start == BATCH_DOCUMENTS or n + 1 == len(texts):
            yield slice(start, n + 1)
            start, size = n + 1, 0


def _numbered(side: int) -> Iterator[int]:
    """Numbers that no other task of the stage gives out; repeating the task repeats them."""
    return count(TaskContext.get().partitionId() << 32 | side, 2)


def _long_documents(documents: DataFrame, paths: tuple[str, str], size: int) -> DataFrame:
    """Each long document (id, text) with the fragment of its whole text, NULL where the bytes differ."""
    kind = documents.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, doc, text in zip(*batch.columns):
                parts = [(n, *part) for n, part in enumerate(cut_ranges(text.as_py(), size))]
                columns = [pa.array([x.as_py()] * len(parts), x.type) for x in (key, doc)]
                types = [pa.int32(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                columns += [pa.array(values, t) for values, t in zip(zip(*parts), types)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "id", "part", "a_text", "a_start", "b_text", "b_start"])

    folder = new_run_folder(documents.sparkSession, "ranges")
    columns = f"key long, id {kind}, part int, a_text string, a_start long, b_text string, b_start long"
    keyed = documents.select(F.monotonically_increasing_id().alias("key"), "id", "text")
    keyed.mapInArrow(cut, columns).repartition("key", "part").write.parquet(folder)
    ranges = documents.sparkSession.read.parquet(folder)

    @F.arrow_udf("binary")
    def fragment(a_text: pa.Array, a_start: pa.Array, b_text: pa.Array, b_start: pa.Array) -> pa.Array:
        pair = tokenizer_pair(*paths)
        found = [_fragment(*(x.as_py() for x in row), pair) for row in zip(a_text, a_start, b_text, b_start)]
        return pa.array([x and pickle.dumps(x) for x in found], pa.binary())

    @F.arrow_udf("binary")
    def composed(neighbours: pa.Array) -> pa.Array:
        pair, found = tokenizer_pair(*paths), []
        for row in neighbours:
            own = [x["fragment"].as_py() for x in row]
            whole = None not in own and reduce(lambda x, y: x.then(y, pair), map(pickle.loads, own))
            found.append(pickle.dumps(whole) if whole else None)
        return pa.array(found, pa.binary())

    parts = (ranges.agg(F.max("part")).first()[0] or 0) + 1
    fragments = ranges.select("key", "id", "part", fragment("a_text", "a_start", "b_text", "b_start").alias("fragment"))
    while parts > 1:
        neighbours = fragments.groupBy("key", F.floor(F.col("part") / FAN).cast("int").alias("above")).agg(
            F.first("id").alias("id"), F.sort_array(F.collect_list(F.struct("part", "fragment"))).alias("neighbours")
        )
        fragments = neighbours.select("key", "id", F.col("above").alias("part"), composed("neighbours").alias("fragment"))
        parts = -(-parts // FAN)
    return fragments.select("id", "fragment")


def align_tokens(
    documents: DataFrame,
    byte_path: str,
    piece_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    range_size: int = 1 << 16,
) -> DataFrame:
    """How the tokens of a byte-level BPE file (A) and a model of pieces (B) share each text.

    Both encode the text with a space before it.  Returns for each row (id, n_a, n_b,
    n_groups, n_links, n_best, count_sum, groups_sha256).  Tokens that share bytes
    are linked.  The count of a pair of ids is the number of documents that hold it
    linked: ``count_sum`` adds it up over a document's links, and ``n_best`` counts the
    links whose pair has the highest count of its A id, ties included.  The digest is
    that of all groups, ids joined by commas, A and B by a bar, groups by semicolons.

    NULL and empty texts, and those whose bytes B does not give back, have zeros and
    an empty digest.  Every row stands for itself, also if it is repeated or has no
    id.  Other columns are not read.  Texts of more than ``range_size`` bytes are cut
    into ranges of as many characters.
    """
    spark, paths = documents.sparkSession, (byte_path, piece_path)
    kind = documents.schema[id_column].dataType.simpleString()
    documents = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    is_long = F.octet_length("text") > range_size

    def link_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, numbers = tokenizer_pair(*paths), _numbered(0)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for own in _batches(texts):
                docs = batch.column(0)[own.start : own.stop]
                yield _link_batch(next(numbers), docs, texts[own], pair)

    def link_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, numbers = tokenizer_pair(*paths), _numbered(1)
        for batch in batches:
            for n, pickled in enumerate(batch.column(1)):
                found = pickled.is_valid and pickle.loads(pickled.as_py())
                whole = Closed.of(found.prefix, pair) + found.closed if found else Closed.of(Tokens(), pair)
                yield _linked_documents(
                    next(numbers), batch.column(0)[n : n + 1], np.append(whole.tokens, whole.times.sum())[None],
                    [_sha256(whole.text)], whole.pairs, np.zeros_like(whole.pairs), whole.times,
                )

    columns = (
        f"batch long, docs array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
        "groups_sha256 array<string>, pairs array<long>, holders array<int>, doc array<short>, times array<int>"
    )
    short = documents.where(~is_long).mapInArrow(link_short, columns)
    long = _long_documents(documents.where(is_long), paths, range_size).mapInArrow(link_long, columns)
    folder = new_run_folder(spark, "links")
    short.union(long).write.parquet(folder)
    linked = spark.read.parquet(folder)

    asked = linked.select("batch", F.inline(F.arrays_zip("pairs", "holders")))
    counts = asked.groupBy("pairs").agg(F.sum("holders").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pairs", B_BITS)))
    counts = counts.withColumn("best", F.col("n") == highest)
    answer = F.sort_array(F.collect_list(F.struct("pairs", "n", "best")))
    answers = asked.join(counts, "pairs").groupBy("batch").agg(answer.alias("answer"))

    @F.arrow_udf("array<struct<n_best:long,count_sum:long>>")
    def summed(docs: pa.Array, holders: pa.Array, doc: pa.Array, times: pa.Array, answer: pa.Array) -> pa.Array:
        found = []
        for n, size in enumerate(docs.value_lengths().to_pylist()):
            sums = np.zeros((2, size), np.int64)
            if answer[n].is_valid:
                own, often = doc[n].values.to_numpy(), times[n].values.to_numpy().astype(np.int64)
                fields = answer[n].values
                for row, name in enumerate(("best", "n")):
                    value = fields.field(name).to_numpy(zero_copy_only=False).astype(np.int64)
                    np.add.at(sums[row], own, often * np.repeat(value, holders[n].values.to_numpy()))
            found.append([{"n_best": best, "count_sum": total} for best, total in sums.T.tolist()])
        return pa.array(found, pa.list_(pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])))

    sums = summed("docs", "holders", "doc", "times", "answer")
    own = ["docs", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    joined = linked.join(answers, "batch", "left").select(*own, sums.alias("sums"))
    rows = joined.select(F.inline(F.arrays_zip(*own, "sums")))
    return rows.select(
        F.col("docs").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "sums.n_best", "sums.count_sum", "groups_sha256"
    )
