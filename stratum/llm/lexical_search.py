"""Ranked lexical search over bit-sliced Bloom signatures.

The index holds documents in blocks.  A block's signature has one row of bits
per Bloom position and one bit per document, so a few row reads tell for all
documents at once where a term may occur.  Signatures never miss a term, hence
weighted sums of their rows bound every document's score from above.  Only
documents whose bound reaches the best scores found so far are scored exactly.

A term enters the signature once for each level of ``LEVELS`` that its number
of occurrences reaches, which keeps the bounds close for terms that occur once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import new_run_folder

#: Terms are runs of letters and digits; every character beyond ASCII counts as a letter.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Numbers of occurrences from which a term has a signature entry of its own.
LEVELS = (1, 2, 4)
#: Bloom positions for each entry, bits for each entry at least, and bits in a document's signature at most.
PROBES, SPARSE, WIDEST = 3, 8, 1 << 20
#: A block ends at so many bits or documents.
BLOCK_BITS, BLOCK_DOCUMENTS = 1 << 21, 1024
#: Pairs of a query and a document that are scored at a time.
PAIRS = 20_000


class _Terms(dict):
    """64-bit hashes of terms, each worked out once."""

    def __missing__(self, term: bytes) -> int:
        self[term] = found = xxhash.xxh3_64_intdigest(term)
        return found


def term_counts(text: str | None, known: _Terms) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's terms in rising order, and how often each occurs."""
    words = (text or "").encode().translate(TERM_BYTES).split()
    if len(known) > 1_000_000:
        known.clear()
    return np.unique(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), return_counts=True)


def _positions(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """PROBES rows of Bloom positions for each term at a level of occurrences."""
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    shifts = np.arange(1, PROBES + 1, dtype=np.uint64)[:, None] * np.uint64(20)
    return ((mixed >> (np.uint64(64) - shifts)) & np.uint64(width - 1)).astype(np.int64)


def _signature(documents: list[tuple[np.ndarray, np.ndarray]], width: int) -> bytes:
    """Bits of a block: a row for each Bloom position, in it a bit for each document."""
    bits = np.zeros((width, -(-len(documents) // 8) * 8), bool)
    for n, (hashes, counts) in enumerate(documents):
        for level in LEVELS:
            bits[_positions(hashes[counts >= level], level, width), n] = True
    return np.packbits(bits, axis=1).tobytes()


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents' terms in blocks, each with the bit-sliced signature of its documents.

    Returns (ids, width, signature, sizes, hashes, counts): a row for each block of
    documents of similar size, with every document's distinct terms as 64-bit
    hashes.  Two terms with one hash would be taken for the same; among a
    billion distinct terms that befalls a query of 5,000 terms once in three
    million times.  NULL and empty texts are left out, as they have no terms.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting = _Terms(), {}

        def block(width: int) -> pa.RecordBatch:
            ids, texts = zip(*waiting.pop(width))
            hashes, counts = (np.concatenate(x) for x in zip(*texts))
            row = {
                "ids": pa.array([ids], pa.list_(kind)),
                "width": pa.array([width], pa.int32()),
                "signature": pa.array([_signature(texts, width)], pa.binary()),
                "sizes": pa.array([[len(x) for x, _ in texts]], pa.list_(pa.int32())),
                "hashes": pa.array([hashes.tobytes()], pa.binary()),
                "counts": pa.array([counts.astype(np.int32).tobytes()], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(row)

        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, text in zip(*batch.columns):
                hashes, counts = term_counts(text.as_py(), known)
                if not hashes.size:
                    continue
                entries = sum(int(np.count_nonzero(counts >= level)) for level in LEVELS)
                width = min(WIDEST, max(64, 1 << (SPARSE * entries - 1).bit_length()))
                waiting.setdefault(width, []).append((doc.as_py(), (hashes, counts)))
                if len(waiting[width]) >= min(BLOCK_DOCUMENTS, BLOCK_BITS // width):
                    yield block(width)
        for width in [*waiting]:
            yield block(width)

    kind = documents.schema[id_column].dataType.simpleString()
    columns = f"ids array<{kind}>, width int, signature binary, sizes array<int>, hashes binary, counts binary"
    return documents.select(id_column, text_column).mapInArrow(index, columns)


class _Queries:
    """Weighted terms of several queries, laid end to end."""

    def __init__(self, texts: list[str], frequencies: dict[int, int], documents: int, terms: int):
        known = _Terms()
        counted = [term_counts(text, known) for text in texts]
        self.hashes = np.unique(np.concatenate([hashes for hashes, _ in counted]))
        rarity = [floor(1000 * log((2 * documents + 2) / (2 * frequencies.get(h, 0) + 1))) for h in self.hashes.tolist()]
        self.term = np.concatenate([np.searchsorted(self.hashes, hashes) for hashes, _ in counted])
        self.weight = np.array(rarity, np.int64)[self.term] * np.concatenate([counts for _, counts in counted])
        self.sizes = np.array([len(hashes) for hashes, _ in counted])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.documents, self.terms = documents, terms

    def part(self, occurrences: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to the score of a document of ``length`` terms."""
        occurrences = np.asarray(occurrences, np.int64)
        scale = 25 + 75 * length * self.documents // self.terms
        return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * scale)

    def bounds(self, signature: np.ndarray, lengths: np.ndarray, peaks: np.ndarray) -> np.ndarray:
        """No document's score for a query (rows) is above this."""
        total, below = 0, 0
        for level, following in zip(LEVELS, [*LEVELS[1:], None]):
            rows = signature[_positions(self.hashes, level, len(signature))]
            there = np.unpackbits(np.bitwise_and.reduce(rows), axis=1, count=len(lengths))
            sums = np.add.reduceat(there[self.term] * self.weight[:, None].astype(np.int32), self.starts, dtype=np.int64)
            most = self.part(np.maximum(peaks, level) if following is None else following - 1, lengths)
            total, below = total + sums * np.maximum(0, most - below), most
        return total

    def scores(self, query: np.ndarray, found: np.ndarray, row: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Exact scores of queries and documents, whose occurrences of all terms stand in a ``row`` of ``found``."""
        sizes = self.sizes[query]
        ends = np.cumsum(sizes)
        which = np.repeat(np.arange(query.size), sizes)
        at = np.arange(which.size) - np.repeat(ends - sizes - self.starts[query], sizes)
        parts = self.weight[at] * self.part(found[row[which], self.term[at]], lengths[which])
        return np.add.reduceat(parts, ends - sizes)


def _statistics(index: DataFrame, hashes: np.ndarray) -> tuple[dict[int, int], int, int]:
    """Documents that hold each query term, documents in all, and their terms with repeats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, terms = np.zeros(hashes.size, np.int64), 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["hashes"], np.uint64)
                at = np.minimum(np.searchsorted(hashes, own), hashes.size - 1)
                holders += np.bincount(at[hashes[at] == own], minlength=hashes.size)
                documents += len(row["sizes"])
                terms += int(np.frombuffer(row["counts"], np.int32).sum(dtype=np.int64))
        there = np.flatnonzero(holders)
        keys = pa.array([*there.tolist(), -1, -2], pa.int64())
        yield pa.RecordBatch.from_arrays([keys, pa.array([*holders[there].tolist(), documents, terms])], ["key", "n"])

    counted = index.select("sizes", "hashes", "counts").mapInArrow(count, "key long, n long")
    totals = {r["key"]: r["n"] for r in counted.groupBy("key").agg(F.sum("n").alias("n")).collect()}
    documents, terms = totals.pop(-1, 0), totals.pop(-2, 0)
    return {int(hashes[key]): n for key, n in totals.items()}, documents, terms


def _block_scores(row: dict, queries: _Queries, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Queries, documents of the block and exact scores, wherever a score can reach ``least``."""
    sizes = np.array(row["sizes"])
    hashes, counts = np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["counts"], np.int32)
    starts = np.cumsum(sizes) - sizes
    lengths = np.add.reduceat(counts, starts, dtype=np.int64)
    signature = np.frombuffer(row["signature"], np.uint8).reshape(row["width"], -1)
    query, document = np.nonzero(queries.bounds(signature, lengths, np.maximum.reduceat(counts, starts)) >= least[:, None])
    left, place = np.unique(document, return_inverse=True)
    found = np.zeros((left.size, queries.hashes.size), np.int32)
    for n, doc in enumerate(left.tolist()):
        own = slice(starts[doc], starts[doc] + sizes[doc])
        at = np.minimum(np.searchsorted(hashes[own], queries.hashes), sizes[doc] - 1)
        found[n] = np.where(hashes[own][at] == queries.hashes, counts[own][at], 0)
    for at in range(0, query.size, PAIRS):
        some = slice(at, at + PAIRS)
        yield query[some], document[some], queries.scores(query[some], found, place[some], lengths[document[some]])


def _best(index: DataFrame, texts: dict[int, str], wanted: int) -> DataFrame:
    """The best documents in each partition for each numbered query, as (query, id, score)."""
    known = _Terms()
    hashes = np.unique(np.concatenate([term_counts(text, known)[0] for text in texts.values()]))
    queries = _Queries([*texts.values()], *_statistics(index, hashes))
    numbers = [*texts]
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in numbers]
        least = np.ones(len(numbers), np.int64)
        for batch in batches:
            ids_type = batch.schema.field("ids").type.value_type
            for row in batch.to_pylist():
                ids = row["ids"]
                for query, document, scores in _block_scores(row, queries, least):
                    good = scores >= least[query]
                    for q, doc, score in zip(query[good].tolist(), document[good].tolist(), scores[good].tolist()):
                        best[q].append((-score, ids[doc] is None, ids[doc] or 0, ids[doc]))
                    for q in np.unique(query[good]).tolist():
                        best[q] = heapq.nsmallest(wanted, best[q], key=lambda x: x[:3])
                        if len(best[q]) == wanted:
                            least[q] = -best[q][-1][0]
        rows = [(numbers[q], x[3], -x[0]) for q, own in enumerate(best) for x in own]
        if rows:
            types = [pa.int32(), ids_type, pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["query", "id", "score"])

    return index.mapInArrow(search, f"query int, id {kind}, score long")


def best_documents(
    index: DataFrame, queries: DataFrame, wanted: int = 10, id_column: str = "item_id", text_column: str = "text", terms: int = 10_000
) -> DataFrame:
    """The ``wanted`` documents of highest score for each query, as (id, rank, doc_id, score).

    ``index`` comes from ``build_index`` and should be stored.  Scores weigh rare terms
    more and repeated ones less, allow for the document's length, and are whole
    numbers; a document without any of the terms has none.  Equal scores go by the
    smaller id, NULL last.  Every row of documents stands for itself; repeated
    queries count once.  Queries without terms give no rows.

    Queries are sent to the executors in groups of about ``terms`` terms, and each
    group goes over the index once for its statistics and once for the search.
    """
    found, group, size = [], {}, 0
    known, items = _Terms(), []
    for item, text in queries.select(id_column, text_column).distinct().toLocalIterator():
        if own := term_counts(text, known)[0].size:
            group[len(items)] = text
            items.append((len(items), item))
            size += own
        if size >= terms:
            found.append(_best(index, group, wanted))
            group, size = {}, 0
    if group:
        found.append(_best(index, group, wanted))
    kind = queries.schema[id_column].dataType.simpleString()
    names = queries.sparkSession.createDataFrame(items, f"query int, `{id_column}` {kind}")
    if not found:
        return names.select(id_column, F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
    return ranked.join(names, "query").select(id_column, "rank", F.col("id").alias("doc_id"), "score")


def stored_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The index of the documents, written to the shared folder."""
    folder = new_run_folder(documents.sparkSession, "index")
    build_index(documents, id_column, text_column).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)
