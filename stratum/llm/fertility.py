"""Quality rules for documents, with tokenizer fertility as the main measure.

A public vocabulary spends few tokens on text that looks like its language, and
many on noise.  Three figures tell them apart: characters per token, the share
of tokens that are single bytes for lack of a better piece, and the entropy of
the tokens.  Each language has its own band for them.  Fragments of real words
can look ordinary to a vocabulary, so symbols between words are limited as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import BLANK, pieces


class Band(NamedTuple):
    """Limits within which a text of the language is ordinary."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


#: Limits by language.  The least characters per token are what all but 0.5 % of
#: documents labelled as good prose reach (950 English, 242 German, 234 French and
#: 155 Spanish ones); the other limits lie outside all of them.
BANDS = {
    "en": Band(2.45, 8.0, 0.10, 4.6),
    "de": Band(2.42, 8.0, 0.10, 4.6),
    "fr": Band(2.06, 8.0, 0.10, 4.6),
    "es": Band(2.11, 8.0, 0.10, 4.6),
}
#: For languages without limits of their own: by script, as the vocabulary knows
#: few pieces outside Latin and spells much of other scripts in bytes.
LATIN, OTHER_SCRIPTS = Band(1.6, 8.0, 0.20, 4.0), Band(0.3, 6.0, 0.98, 3.0)

#: In texts of fewer tokens, one name or key weighs so much that the characters per
#: token may lie further off by this factor.
SHORT_TEXT, SHORT_ROOM = 100, 2.0
#: Entropy grows with the number of tokens; no text needs more than this share of the most it can have.
ENTROPY_SHARE = 0.75

#: Symbols for each word.  The same good prose has none; tables of fragments and
#: words with symbols after them have 0.35 and more.
MOST_SYMBOLS = 0.2

LETTERS, BEYOND_LATIN = regex.compile(r"\p{L}+"), regex.compile("[^\0-\u024f]+")

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "n_tokens": "long", "chars_per_token": "double", "byte_share": "double", "token_entropy": "double",
}


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(starts, np.uint64)
    for n in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[n : n + starts]
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not again.size:
        return 0
    begins = np.isin(runs, again)
    covered = np.zeros(len(words), bool)
    for n in range(window):
        covered[n : n + starts] |= begins
    return int(covered.sum())


def counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; words end at ASCII white space."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANK)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(n) for n in range(model.get_piece_size())])


def fertility(text: str, path: str) -> tuple[int, float, float, float]:
    """n_tokens, characters per token, share of byte tokens and entropy in bits."""
    model, is_byte = _vocabulary(path)
    seen = np.zeros(len(is_byte), np.int64)
    for ids in model.encode([*pieces(text)], num_threads=1):
        seen += np.bincount(ids, minlength=seen.size) if ids else 0
    total = int(seen.sum())
    if not total:
        return 0, 0.0, 0.0, 0.0
    share = seen[seen > 0] / total
    return total, len(text) / total, float(seen[is_byte].sum() / total), float(-(share * np.log2(share)).sum())


def is_latin(text: str) -> bool:
    """Whether at least half of all letters are Latin; true without letters."""
    letters = "".join(LETTERS.findall(text))
    return 2 * len(BEYOND_LATIN.sub("", letters)) >= len(letters)


def _within_band(language: str | None, text: str, tokens: int, chars: float, byte_share: float, entropy: float) -> bool:
    band = BANDS.get((language or "").lower()) or (LATIN if is_latin(text) else OTHER_SCRIPTS)
    room = SHORT_ROOM if tokens < SHORT_TEXT else 1.0
    return (
        band.least_chars / room <= chars <= band.most_chars * room
        and byte_share <= band.most_bytes + 2 / tokens
        and entropy >= min(band.least_entropy, ENTROPY_SHARE * log2(tokens))
    )


def judge_quality(
    documents: DataFrame, path: str, text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """All documents with ``quality``: the MEASURES, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 10 words, or with over a
    fifth of its words in repeated 5-word windows.  Others are kept if they have at
    most one symbol for every five words and their fertility lies in the band of
    their language.  ``path`` is a sentencepiece model that every executor can open.

    A NULL or empty text has no words and fails.  A NULL or unknown language is
    judged by the script of its letters.  Each row is judged by itself.  An input
    column named quality is replaced.
    """
    names = [*MEASURES, "base_failed", "kept"]
    kinds = [*MEASURES.values(), "boolean", "boolean"]

    @F.arrow_udf("struct<" + ",".join(map(":".join, zip(names, kinds))) + ">")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, languages in batches:
            rows = []
            for text, language in zip(texts, languages):
                text = text.as_py() or ""
                base, tokens = counts(text), fertility(text, path)
                failed = base[0] < 10 or 100 * base[4] > 20 * base[0]
                kept = not failed and base[2] <= MOST_SYMBOLS * base[0] and _within_band(language.as_py(), text, *tokens)
                rows.append((*base, *tokens, failed, kept))
            types = [pa.int64()] * 6 + [pa.float64()] * 3 + [pa.bool_()] * 2
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return documents.withColumn("quality", judge(F.col(text_column), F.col(language_column)))
