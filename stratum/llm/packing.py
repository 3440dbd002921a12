"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Only the number of pieces of each length decides how they are packed, and a
capacity bounds the number of lengths.  So the plan is made from that histogram
by bin completion: around the largest piece left, branch-and-bound looks for the
filling that wastes least, and the filling is repeated while its lengths last.
The plan's size depends on the capacity, not on the corpus.  Spark then gives
every piece its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.ranks import RANK_BITS, rank_by_length
from stratum.llm.word_bpe import byte_alphabet
from stratum.session import new_run_folder

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = ["piece", "start", "length", "doc_tokens", "ids"]


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file whose ids are in the order of its merges."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    to_byte = {c: b for b, c in byte_alphabet().items()}
    added = {x["content"]: x["id"] for x in settings["added_tokens"]}
    ranks = {
        bytes(map(to_byte.__getitem__, token)): n for token, n in settings["model"]["vocab"].items() if token not in added
    }
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path)


def token_ids(text: str, path: str, special: bool = True) -> np.ndarray:
    """Ids of a whole text.

    Names of special tokens in it become those tokens, or with ``special`` off are
    ordinary text.
    """
    encoding = byte_encoding(path)
    try:
        return encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
    except ValueError:  # the fast encoder gives up on about a million blanks in a row
        tokenizer = _tokenizer(path)
        tokenizer.encode_special_tokens = not special
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def tokenized_pieces(
    documents: DataFrame, path: str, capacity: int = 2048, end: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's tokens and an ``end`` token, in pieces of at most ``capacity``.

    Returns (id, piece, start, length, doc_tokens, ids): doc_tokens counts the
    document's tokens, and ids are little-endian unsigned 32-bit numbers.  Only documents over the capacity are cut;
    their first piece takes the remainder.  A NULL or empty text is the end token
    alone.  Repeated rows give repeated pieces; other columns are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc, text in zip(*(batch.column(n).slice(at, 500).to_pylist() for n in (0, 1))):
                    ids = np.append(token_ids(text or "", path), end).astype("<u4")
                    starts = [0, *range(len(ids) % capacity or min(capacity, len(ids)), len(ids), capacity)]
                    for n, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((doc, n, start, stop - start, len(ids), ids[start:stop].tobytes()))
                types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], [id_column, *PIECE]
                )

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        cut, f"`{id_column}` {kind}, piece int, start long, length long, doc_tokens long, ids binary"
    )


def least_waste(lengths: list[int], left: Counter, room: int, nodes: int = 2000) -> list[int]:
    """Lengths that together fill ``room`` best; ``lengths`` ascend and are those in ``left``.

    The longest piece that fits is tried first, so the best-fit filling is the
    first one to beat.  A branch ends when all shorter pieces together would
    still waste as much as the best filling.  Each filling is met in one order
    only, and one that another can be added to gives way to the fuller one.
    After ``nodes`` steps the best so far stands.
    """
    best: list[int] = []
    waste, steps = room, 0
    used: Counter = Counter()
    volume = [*accumulate(length * left[length] for length in lengths)]

    def search(room: int, below: int, chosen: list[int]) -> None:
        nonlocal best, waste, steps
        if room < waste:
            best, waste = chosen, room
        for n in range(min(below, bisect_right(lengths, room)) - 1, -1, -1):
            length = lengths[n]
            steps += 1
            if not waste or steps > nodes:
                return
            if used[length] == left[length]:
                continue
            if room - volume[n] >= waste:
                break
            used[length] += 1
            search(room - length, n + 1, [*chosen, length])
            used[length] -= 1

    search(room, len(lengths), [])
    return best


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Fillings as (times, lengths) that use up the histogram of lengths."""
    left = Counter({length: n for length, n in histogram.items() if n})
    lengths, plan = sorted(left), []
    while lengths:
        left[lengths[-1]] -= 1
        filling = [lengths[-1], *least_waste(lengths, left, capacity - lengths[-1])]
        left[lengths[-1]] += 1
        uses = Counter(filling)
        times = min(left[length] // n for length, n in uses.items())
        plan.append((times, filling))
        for length, n in uses.items():
            left[length] -= times * n
            if not left[length]:
                lengths.remove(length)
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, cells: int = 50_000) -> DataFrame:
    """All pieces with ``sequence_id`` and ``offset``, in as few sequences as the search finds.

    ``pieces`` has a ``length`` of 1 to ``capacity`` in every row.  Sequences are
    numbered from 0, and offsets leave no gaps.  A very common length is
    ranked in many tasks (see ``rank_by_length``).

    Repeated rows are packed one by one.  No pieces give no rows.  Input columns
    named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    folder = new_run_folder(spark, "pieces")
    pieces.drop("sequence_id", "offset").write.parquet(folder)
    pieces = spark.read.parquet(folder)
    histogram = {length: n for length, n in pieces.groupBy("length").count().collect()}
    plan = plan_packing(histogram, capacity)

    #: Ranks of a length from ``first`` on go to the sequences from ``sequence`` on.
    entries, taken, sequence = [], Counter(), 0
    for times, filling in plan:
        offset = 0
        for length in filling:
            entries.append((length << RANK_BITS | taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    firsts, sequences, offsets = np.array(sorted(entries), np.int64).reshape(-1, 3).T

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        key = length.to_numpy().astype(np.int64) << RANK_BITS | rank.to_numpy()
        at = np.searchsorted(firsts, key, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequences[at] + key - firsts[at]), pa.array(offsets[at])], ["sequence_id", "offset"]
        )

    ranked = rank_by_length(pieces, histogram, cells)
    return ranked.select("row", place("length", "rank").alias("place")).select("row.*", "place.*")
