"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles, so similar texts differ in few bits.  Documents link when their
fingerprints differ in at most ``radius`` bits.

Candidates come from covering locality-sensitive hashing: each of the
``2 ** (radius + 1) - 1`` hash tables keeps about half of the bits, and the
masks are built so that any ``radius`` bits are blanked together by at least
one of them.  Every pair within the radius therefore shares a bucket; no pair
is missed by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.session import shared_folder

BITS = 64


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of one UTF-8 text: A-Z lower-cased, split at ASCII white space.

    Repeated shingles count each time.  A text of fewer words is one shingle;
    a text without words (or NULL) has fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, runs)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, hashes.size, 65_536):
        part = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > hashes.size, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return of_batch(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits are outside at least one of them.

    Bit i carries a non-zero vector of radius + 1 bits.  Mask v keeps the bits
    whose vector has an odd number of ones in common with v.  Any ``radius``
    vectors leave some v orthogonal to all of them, and its mask blanks them.
    """
    tables = 2 ** (radius + 1) - 1
    vectors = [i % tables + 1 for i in range(BITS)]
    return [
        sum(1 << i for i, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        for v in range(1, tables + 1)
    ]


def _stars(members: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Groups of a bucket, each as members found and the root they link to.

    Members are in one group when steps within the radius lead between them.  Each newly reached member is compared with those not yet reached, so a dense
    group costs a few passes, and gives one link per member rather than all pairs.
    """
    rest = np.unique(members)
    while rest.size > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and rest.size:
            near = np.bitwise_count(rest ^ reached.pop()) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                yield found, root


def fingerprint_links(fingerprints: DataFrame, radius: int = 3, block: int = 32_768) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within the radius.

    Two fingerprints are in one component of the links exactly when steps of at
    most ``radius`` bits lead from one to the other.  A bucket of more than
    ``block`` members is cut into blocks and each pair of blocks is compared by
    a task of its own, so that no task holds more than two blocks.
    """
    keys = [
        F.struct(F.lit(n).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("key"))
        for n, mask in enumerate(covering_masks(radius))
    ]
    keyed = fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    shared = (
        keyed.groupBy("table", "key")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .select("table", "key", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")),
    )
    buckets = (
        keyed.join(shared, ["table", "key"])
        .withColumn("own", own)
        .select("table", "key", "fingerprint", F.inline(pairs))
        .groupBy("table", "key", "i", "j")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            members = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
            ends = column.offsets.to_numpy()
            links = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
            for start, end in zip(ends[:-1], ends[1:]):
                links += [(found, np.full_like(found, root)) for found, root in _stars(members[start:end], radius)]
            sides = (np.concatenate(side).view(np.int64) for side in zip(*links))
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in sides], ["a", "b"])

    return buckets.mapInArrow(link, "a long, b long").distinct()


def _signed(value: int) -> int:
    """The same 64 bits read as a signed number, as Spark's long holds them."""
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def near_duplicates(
    documents: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document with its fingerprint and its group of near duplicates.

    Returns (id, fingerprint, component_id): 16 hexadecimal digits, and the
    smallest id that the document reaches over links, its own included.  Equal
    texts share a fingerprint and meet before any comparison, so a group of
    copies counts once however large it is.

    NULL, empty and blank texts have fingerprint zero and link like any other.
    A row with a NULL id gets its group's smallest id; a repeated row is
    returned as often as it comes.  Other columns, whatever their names, are
    not read.  An empty table gives no rows.
    """
    shared_folder(documents.sparkSession)
    prints = documents.select(
        F.col(id_column).alias("id"), fingerprint_column(F.col(text_column), shingle).alias("fingerprint")
    ).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("smallest")).checkpoint()
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    members = distinct.join(
        roots.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = members.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
