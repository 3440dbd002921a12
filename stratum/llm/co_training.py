"""A document quality classifier trained from two views of few labels.

One view sees the text: how words end, how varied and how clean they are.  The
other sees what is known about the page: language, source, length and layout.
Each view labels the documents it is surest about for the other one, round by
round, so that both learn from far more documents than were labelled by hand.
Finally each view is calibrated on labelled documents kept aside, and their
evidence is added up to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.texts import BLANK
from stratum.session import new_run_folder

ENDINGS, SOURCES = 256, 32
CAPITALS = regex.compile(r"\p{Lu}+")


class Line(NamedTuple):
    """A logistic model: weights, the last one for the constant, over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]


def content_features(text: str) -> np.ndarray:
    """How words end, as square roots of their shares, and seven figures of variety and noise."""
    words = text.encode().split()
    size = max(1, len(words))
    ends = np.fromiter((crc32(word[-3:]) for word in words), np.uint32, len(words)) % ENDINGS
    characters = max(1, len(text))
    figures = (
        len(set(words)) / size ** 0.8,
        sum(a == b for a, b in zip(words, words[1:])) / size,
        min(30.0, characters / size) / 10,
        sum(map(text.count, "#*$%&|<>!")) / size,
        sum(map(len, CAPITALS.findall(text))) / characters,
        sum(map(text.count, ".,;?")) / size,
        np.log1p(size) / 10,
    )
    return np.concatenate([np.sqrt(np.bincount(ends, minlength=ENDINGS) / size), figures])


def page_features(text: str, language: str | None, source: str | None) -> np.ndarray:
    """Language and source as hashed flags; length and the layout of lines as figures."""
    flags = np.zeros(2 * SOURCES)
    flags[crc32((language or "").encode()) % SOURCES] = 1
    flags[SOURCES + crc32((source or "").encode()) % SOURCES] = 1
    lines = np.array([len(line) for line in text.split("\n") if line.strip(BLANK)] or [0])
    spaces = text.count(" ") / max(1, len(text))
    figures = (np.log1p(len(text)), np.log1p(lines.size), np.log1p(lines.mean()), np.log1p(lines.std()), np.log1p(lines.max()), 10 * spaces)
    return np.concatenate([flags, figures])


def fit_line(rows: np.ndarray, labels: np.ndarray, ridge: float = 3.0, rounds: int = 12) -> Line:
    """Ridge logistic regression by Newton steps."""
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    x = np.column_stack([(rows - mean) / scale, np.ones(len(rows))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return Line(mean, scale, weights)


def document_key(text: str | None, language: str | None, source: str | None) -> int:
    """64 bits that copies of a document share."""
    whole = "\0".join((text or "", language or "", source or ""))
    return int(np.uint64(xxhash.xxh64_intdigest(whole.encode())).view(np.int64))


def document_views(documents: DataFrame) -> DataFrame:
    """(key, content, page) of every document, stored: both views' features as 32-bit numbers."""

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = [*zip(*(column.to_pylist() for column in batch.slice(at, 1000).columns))]
                keys = pa.array([document_key(*row) for row in rows], pa.int64())
                content = pa.array([content_features(row[0] or "").astype("<f4").tobytes() for row in rows], pa.binary())
                page = pa.array([page_features(row[0] or "", *row[1:]).astype("<f4").tobytes() for row in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([keys, content, page], ["key", "content", "page"])

    folder = new_run_folder(documents.sparkSession, "views")
    found = documents.select("text", "lang", "source").mapInArrow(views, "key long, content binary, page binary")
    found.write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _features(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f4").reshape(len(column), -1).astype(float)


def surest_documents(pool: DataFrame, models: list[Line], known: list[np.ndarray], most: int, sure: float) -> list[tuple]:
    """(view, label, key, content, page): what each view is surest of, at most ``most`` of either label.

    All of ``pool`` is scored.  Documents whose keys are ``known`` to the other
    view are passed over, and copies count once.
    """
    least = np.log(sure / (1 - sure))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {(n, label): (np.empty(0, np.int64), np.empty(0)) for n in (0, 1) for label in (0, 1)}
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            for n, model in enumerate(models):
                margin, free = model.margin(_features(batch.column(1 + n))), ~np.isin(keys, known[1 - n])
                for label, confidence in ((1, margin), (0, -margin)):
                    rows = free & (confidence > least)
                    found, own = (np.concatenate(x) for x in zip(held[n, label], (keys[rows], confidence[rows])))
                    found, first = np.unique(found, return_index=True)
                    order = np.argsort(-own[first], kind="stable")[:most]
                    held[n, label] = found[order], own[first][order]
        for (n, label), (found, own) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(found.size, n, np.int32)), pa.array(np.full(found.size, label, np.int32)), pa.array(found), pa.array(own)],
                ["view", "label", "key", "confidence"],
            )

    by_confidence = Window.partitionBy("view", "label").orderBy(F.desc("confidence"), "key")
    surest = (
        pool.mapInArrow(best, "view int, label int, key long, confidence double")
        .groupBy("view", "label", "key")
        .agg(F.max("confidence").alias("confidence"))
        .withColumn("rank", F.row_number().over(by_confidence))
        .where(F.col("rank") <= most)
        .select("view", "label", "key")
        .collect()
    )
    wanted = np.unique(np.array([row["key"] for row in surest], np.int64))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each wanted document once."""
        missing = wanted
        for batch in batches:
            keys, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            rows = np.isin(keys, missing)
            missing = np.setdiff1d(missing, keys[rows])
            yield batch.take(pa.array(first[rows]))

    rows = {r["key"]: r for r in pool.mapInArrow(fetch, pool.schema).dropDuplicates(["key"]).collect()} if wanted.size else {}
    return [(r["view"], r["label"], r["key"], *(np.frombuffer(rows[r["key"]][x], "<f4") for x in ("content", "page"))) for r in surest]


def co_train(
    views: list[np.ndarray], labels: np.ndarray, keys: np.ndarray, pool: DataFrame, rounds: int = 5, most: int = 300, sure: float = 0.95
) -> list[Line]:
    """One model for each view, from labelled rows and all documents of ``pool``.

    In each round, a view scores the whole pool and passes on up to ``most``
    documents of either class, those it is surest of and at least ``sure``, as
    labels for the other view.  Documents with one of the ``keys`` are left out.
    """
    rows, marks, known = [*views], [labels, labels], [keys, keys]
    for _ in range(rounds):
        models = [fit_line(*own) for own in zip(rows, marks)]
        found = surest_documents(pool, models, known, most, sure)
        for n in (0, 1):
            passed = [x for x in found if x[0] == 1 - n]
            if passed:
                rows[n] = np.vstack([rows[n], *(x[3 + n] for x in passed)])
                marks[n] = np.append(marks[n], [x[1] for x in passed])
                known[n] = np.append(known[n], [x[2] for x in passed])
        if not found:
            break
    return [fit_line(*own) for own in zip(rows, marks)]


class QualityModel(NamedTuple):
    """Two calibrated views whose evidence is added up."""

    views: list[Line]
    combined: Line

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        margins = np.column_stack([view.margin(rows) for view, rows in zip(self.views, (content, page))])
        return 1 / (1 + np.exp(-np.clip(self.combined.margin(margins), -30, 30)))


def fit_quality_model(examples: list[tuple], documents: DataFrame | None = None, seed: int = 7) -> QualityModel | None:
    """Fit on labelled (text, lang, source, label) rows and on all ``documents``.

    A quarter of the labelled rows is kept aside to calibrate the views.  Without
    documents each view learns from the labelled rows alone.  Without labels of
    both classes there is nothing to learn, and the result is None.
    """
    labels = np.array([int(label) for *_, label in examples])
    if min((labels == 0).sum(), (labels == 1).sum()) < 4:
        return None
    content = np.array([content_features(text or "") for text, *_ in examples])
    page = np.array([page_features(text or "", language, source) for text, language, source, _ in examples])
    aside = np.zeros(labels.size, bool)
    for label in (0, 1):
        rows = np.flatnonzero(labels == label)
        aside[np.random.default_rng(seed).permutation(rows)[: max(1, rows.size // 4)]] = True
    own, marks = [content[~aside], page[~aside]], labels[~aside]
    if documents is None:
        views = [fit_line(view, marks) for view in own]
    else:
        keys = np.array([document_key(*row[:3]) for row in examples], np.int64)
        views = co_train(own, marks, keys, document_views(documents))
    margins = np.column_stack([view.margin(rows[aside]) for view, rows in zip(views, (content, page))])
    return QualityModel(views, fit_line(margins, labels[aside], ridge=1.0))


def draw_examples(documents: DataFrame, labels: DataFrame, most: int = 6000, label_column: str = "quality") -> list[tuple]:
    """At most ``most`` labelled documents, as (text, lang, source, label).

    Documents are drawn by a hash of their id, so that runs agree, and an id
    gives one row however often it comes.  Ids labelled twice with different
    labels, and NULL labels, count as unlabelled.
    """
    marks = labels.groupBy("doc_id").agg(F.min(label_column).alias("low"), F.max(label_column).alias("high")).where("low = high")
    ids = documents.select("doc_id").where("doc_id IS NOT NULL").distinct().join(marks, "doc_id")
    chosen = ids.orderBy(F.xxhash64("doc_id", F.lit(1))).limit(most)
    rows = documents.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "low").agg(F.max(F.struct("text", "lang", "source")).alias("row"))
    return [(*r["row"], r["low"]) for r in sorted(rows.collect(), key=lambda r: r["doc_id"])]


def score_quality(documents: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """All documents with ``quality_score`` from 0 to 1 and ``kept``: whether it reaches the threshold.

    Without a model every score is NULL and every document is kept.  NULL and
    empty texts, languages and sources are scored like any other.  Rows are
    scored one by one.  Input columns named quality_score or kept are replaced.
    """
    if model is None:
        return documents.withColumn("quality_score", F.lit(None).cast("double")).withColumn("kept", F.lit(True))

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [np.empty(0)]
            for at in range(0, len(batch[0]), 1000):
                rows = [*zip(*(column.slice(at, 1000).to_pylist() for column in batch))]
                content = np.array([content_features(text or "") for text, *_ in rows])
                page = np.array([page_features(text or "", *rest) for text, *rest in rows])
                scores.append(model.score(content, page))
            yield pa.array(np.concatenate(scores))

    return documents.withColumn("quality_score", score("text", "lang", "source")).withColumn(
        "kept", F.col("quality_score") >= threshold
    )
