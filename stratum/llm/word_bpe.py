"""BPE with word ends, by speculation and verification.

Exact merging replays every merge of a word.  Here the longest token that fits
is proposed at each place instead, and a vectorised check tells for every pair
of neighbouring tokens whether merging would ever have joined across them.  If
no pair fails, the proposal is the exact encoding.  Only the words that fail are
merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

NEVER = np.iinfo(np.int64).max
#: Words of more bytes are merged one by one.
LONG_WORD = 24
#: Characters of text that are split into words at a time.
PIECE = 1 << 20

#: Words of lower-cased text, and white space as the Unicode property has it.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACE = regex.compile(r"\p{White_Space}+")
#: Characters that str.split() takes for white space although Unicode doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_alphabet() -> dict[int, str]:
    """Printable Latin-1 characters stand for their own byte, the others for 256 onwards."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class WordBpe:
    """Encoder and decoder for a tokenizer file with lower-cased, word-final BPE."""

    def __init__(self, path: str, remembered: int = 300_000):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        vocabulary, suffix = dict(model["vocab"]), model["end_of_word_suffix"]
        added = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self.added = added
        self.split_added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        size = max(chain(vocabulary.values(), added.values())) + 1
        self.tokens = np.full(size, "", object)
        for token, n in chain(vocabulary.items(), added.items()):
            self.tokens[n] = token
        self.final = {t.removesuffix(suffix): n for t, n in vocabulary.items() if t.endswith(suffix)}
        self.inner = {t: n for t, n in vocabulary.items() if not t.endswith(suffix) and t not in added}
        self.longest = max(map(len, self.final))
        #: Length of the longest token that begins with two given characters.
        self.reach: dict[str, int] = {}
        for token in self.inner:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 1))
        self.alphabet = byte_alphabet()
        #: Ids of words and stretches met before, as the bytes of 32-bit numbers.
        self.known: dict[str, bytes] = {}
        self.remembered = remembered
        self._read_merges(vocabulary, model["merges"])

    def _read_merges(self, vocabulary: dict[str, int], merges: list) -> None:
        size = len(self.tokens)
        self.size = size
        parts = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left, right, made = np.array(parts, np.int64).reshape(-1, 3).T
        keys = left * size + right
        self.ranks = {(a, b): n for n, (a, b, _) in reversed([*enumerate(parts)])}
        self.made = made
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        #: How each token comes about: the rank of its merge (-1: none) and both parts.
        self.born, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        self.born[made], self.left[made], self.right[made] = np.arange(len(parts)), left, right
        apart = self._stay_apart(left, right, np.arange(len(parts)))
        sound = np.bincount(made, minlength=size) <= 1
        for n, (a, b, c) in enumerate(parts):
            sound[c] &= apart[n] and sound[a] and sound[b]
        #: Whether merging a token's own text gives that token.
        self.sound = sound

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)

    def _stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge of a rank under ``until`` joins across neighbours a and b.

        Both tokens are taken apart again in reverse order of their merges.  At
        each moment one part of a touches one part of b; a merge of these two
        with a smaller rank than the next merge of either would have come first.
        Of equal merges the left one comes first.
        """
        a, b = a.copy(), b.copy()
        until = np.broadcast_to(until, a.shape).copy()
        good, live = np.ones(a.size, bool), np.arange(a.size)
        while live.size:
            x, y = a[live], b[live]
            good[live] &= self._pair_rank(x, y) >= until[live]
            born_x, born_y = self.born[x], self.born[y]
            undo_x = born_x > born_y
            until[live] = np.where(undo_x, born_x, born_y + 1)
            a[live], b[live] = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            live = live[good[live] & (np.maximum(born_x, born_y) >= 0)]
        return good

    def _propose(self, word: str) -> list[int]:
        """The longest token at each place; the last one ends the word."""
        ids, at, size = [], 0, len(word)
        final, inner, reach, longest = self.final, self.inner, self.reach, self.longest
        while (token := final.get(word[at:]) if size - at <= longest else None) is None:
            end = min(at + reach.get(word[at : at + 2], 1), size - 1)
            while (token := inner.get(word[at:end])) is None:
                end -= 1
            ids.append(token)
            at = end
        ids.append(token)
        return ids

    def _merge(self, words: list[str]) -> list[list[int]]:
        """Exact encodings: the pair of lowest rank is joined first, the leftmost of equals.

        All words take one merge a round.  Row n holds a word's tokens, linked to
        their neighbours, with the rank of the pair that begins at each.
        """
        rows, width = np.arange(len(words)), max(map(len, words)) + 1
        ids = np.full((len(words), width), -1)
        for n, word in enumerate(words):
            ids[n, : len(word)] = [*map(self.inner.__getitem__, word[:-1]), self.final[word[-1]]]
        after = np.tile(np.minimum(np.arange(width) + 1, width - 1), (len(words), 1))
        before = np.tile(np.arange(width) - 1, (len(words), 1))
        ranks = np.full(ids.shape, NEVER)
        ranks[:, :-1] = self._pair_rank(ids[:, :-1], ids[:, 1:])
        while rows.size:
            at = ranks[rows].argmin(axis=1)
            rank = ranks[rows, at]
            rows, at, rank = rows[rank < NEVER], at[rank < NEVER], rank[rank < NEVER]
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            joined = self.made[rank]
            ids[rows, at], ids[rows, gone], ranks[rows, gone] = joined, -1, NEVER
            after[rows, at], before[rows, following] = following, at
            ranks[rows, at] = self._pair_rank(joined, ids[rows, following])
            inner = previous >= 0
            ranks[rows[inner], previous[inner]] = self._pair_rank(ids[rows[inner], previous[inner]], joined[inner])
        return [row[row >= 0].tolist() for row in ids]

    def _merge_long(self, word: str) -> list[int]:
        """As _merge, for one long word: pairs wait in a heap instead of being searched."""
        ids = [*map(self.inner.__getitem__, word[:-1]), self.final[word[-1]]]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        ranks = self.ranks
        waiting = [(ranks[pair], n) for n, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        heapq.heapify(waiting)
        while waiting:
            rank, n = heapq.heappop(waiting)
            m = after[n]
            if m < 0 or ids[n] < 0 or ranks.get((ids[n], ids[m])) != rank:
                continue
            ids[n], ids[m], after[n] = int(self.made[rank]), -1, after[m]
            if after[n] >= 0:
                before[after[n]] = n
            for left, right in ((before[n], n), (n, after[n])):
                if left >= 0 and right >= 0 and (rank := ranks.get((ids[left], ids[right]))) is not None:
                    heapq.heappush(waiting, (rank, left))
        return [n for n in ids if n >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, given in the byte alphabet."""
        proposed = [self._propose(word) for word in words]
        ends = np.cumsum(np.fromiter(map(len, proposed), np.int64, len(words)))
        ids = np.fromiter(chain.from_iterable(proposed), np.int64, ends[-1] if len(words) else 0)
        owner = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(ids[inside] * self.size + ids[inside + 1], return_inverse=True)
        apart = self._stay_apart(pairs // self.size, pairs % self.size)[which]
        failing = np.union1d(owner[inside[~apart]], owner[~self.sound[ids]])
        short = [n for n in failing.tolist() if len(words[n]) <= LONG_WORD]
        for at in range(0, len(short), 20_000):
            group = short[at : at + 20_000]
            for n, exact in zip(group, self._merge([words[n] for n in group])):
                proposed[n] = exact
        for n in failing.tolist():
            if len(words[n]) > LONG_WORD:
                proposed[n] = self._merge_long(words[n])
        return proposed

    def _chunks(self, text: str) -> list[str]:
        """Lower-cased stretches between white space."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return [c for c in SPACE.split(text) if c] if SEPARATORS.search(text) else text.split()

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of stretches not met before."""
        if len(self.known) + len(chunks) > self.remembered:
            self.known.clear()
        new = [c for c in chunks if c not in self.known]
        parts = [[c] if c.isascii() and c.isalpha() else WORD.findall(c) for c in new]
        words = [w for w in dict.fromkeys(chain.from_iterable(parts)) if w not in self.known]
        spelled = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.alphabet) for w in words]
        self.known.update(zip(words, (array("i", ids).tobytes() for ids in self.encode_words(spelled))))
        for chunk, own in zip(new, parts):
            if len(own) != 1 or own[0] != chunk:
                self.known[chunk] = b"".join(map(self.known.__getitem__, own))

    def _pieces(self, text: str) -> Iterator[str | int]:
        """Stretches of about PIECE characters, cut at white space, and special tokens."""
        for part in self.split_added.split(text) if self.split_added and "<" in text else [text]:
            if part in self.added:
                yield self.added[part]
                continue
            at = 0
            while at < len(part):
                cut = SPACE.search(part, at + PIECE)
                end = cut.start() if cut else len(part)
                yield part[at:end]
                at = end

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each whole text.  Words are looked up for many texts at once."""
        found: list[list[bytes]] = []
        waiting: list[tuple[int, list[str]]] = []
        held = 0

        def settle() -> None:
            self._learn(set().union(*(chunks for _, chunks in waiting)))
            for n, chunks in waiting:
                found[n].append(b"".join(map(self.known.__getitem__, chunks)))
            waiting.clear()

        for n, text in enumerate(texts):
            found.append([])
            for piece in self._pieces(text):
                if isinstance(piece, int) or held > PIECE:
                    settle()
                    held = 0
                if isinstance(piece, int):
                    found[n].append(np.array([piece], np.int32).tobytes())
                else:
                    waiting.append((n, self._chunks(piece)))
                    held += len(piece)
        settle()
        return [np.frombuffer(b"".join(parts), np.int32) for parts in found]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them, as a tokenizer without a decoder gives."""
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def _model(path: str) -> WordBpe:
    return WordBpe(path)


def encode_column(text: Column, path: str, texts_at_once: int = 500) -> Column:
    """A text column as a struct of its token ids (``ids``) and the text ``decoded`` from them.

    ``path`` is a tokenizer file that every executor can open.  NULL and empty
    texts have no tokens.  The names of special tokens in a text are encoded as
    those tokens.  Every row stands for itself, so repeated rows give equal ids.
    One function does both, so that a task loads the vocabulary once.
    """
    kinds = [pa.list_(pa.int32()), pa.string()]

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(path)
        for texts in batches:
            done = [pa.array([], pa.struct([*zip(["ids", "decoded"], kinds)]))]
            for at in range(0, len(texts), texts_at_once):
                ids = model.encode(t.as_py() or "" for t in texts[at : at + texts_at_once])
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                tokens = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                decoded = pa.array([*map(model.decode, ids)], pa.string())
                done.append(pa.StructArray.from_arrays([tokens, decoded], ["ids", "decoded"]))
            yield pa.concat_arrays(done)

    return encode(text)
