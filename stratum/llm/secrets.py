"""Secrets in text, with the parts of multipart credentials linked to each other.

Passwords, access identifiers and long hexadecimal keys count wherever they
stand.  Weaker candidates (account names, secret-like strings, endpoints) are
ordinary text on their own.  They are reported only where complementary parts of
a credential lie within the same scope, found by an interval join of all parts
of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kinds whose spans count by themselves, in the order in which ties are listed.
#: "+" with a later length check and "{n,}" find the same spans for the last two.
STRONG = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
ASSIGN_LEAST = 6

#: Kinds that need complementary parts nearby, with the fewest characters of a span.
WEAK = {
    "account": r"(?i:user(?:name)?|login|client_?id)\x20*[:=]\x20*[A-Za-z0-9@_.-]{3,}",
    "secret": "(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"""https?://[^\x20\x09-\x0D"'<>]{4,}""",
}
KINDS = [*STRONG, *WEAK]
IDENTIFIERS, KEYS = ("access", "account"), ("assign", "hex", "secret")

#: Fewest characters of a span of each kind; spans of one kind never overlap.
SHORTEST = {"assign": 12, "access": 20, "hex": 24, "account": 8, "secret": 40, "endpoint": 11}

#: Matches that are placed at a time.
BLOCK = 256

SPAN = "array<struct<start:int,rank:int,end:int>>"


def _in_blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK items.

    Adding to an array copies it, and finding a place in a text passes over all before
    it, so long documents are worked through in blocks.
    """

    def cut(whole: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda n: F.slice(whole, n * BLOCK + 1, F.lit(BLOCK)))

    # As a variable of a function, the array is worked out once and not for every block.
    return F.get(F.transform(F.array(items), cut), F.lit(0))


def _spans(text: Column, kind: str) -> Column:
    """All matches of a kind as (start, rank, end), in code points, end exclusive.

    The text between matches and the matches themselves alternate, so their
    lengths give the places.
    """
    pattern = STRONG.get(kind) or WEAK[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
        keep = part["match"].isNotNull()
        if kind == "assign":
            keep &= F.length(F.regexp_extract(part["match"], pattern, 1)) >= ASSIGN_LEAST
        return F.struct(
            end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans")
        )

    def spans_of(block: Column, start: Column) -> Column:
        first = F.struct(start.alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(block, first, add, lambda state: state["spans"])

    def size_of(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda at, x: at + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0)))

    blocks = _in_blocks(parts)
    starts = F.aggregate(
        F.transform(blocks, size_of), F.array(F.lit(0)), lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size))
    )
    placed = F.transform(F.arrays_zip(blocks.alias("block"), starts.alias("start")), lambda x: spans_of(x["block"], x["start"]))
    return F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(F.flatten(F.filter(placed, F.isnotnull)))


def _linked(parts: Column, scope: int) -> Column:
    """Sorted parts without the weak ones that lack a complementary part in scope.

    An identifier needs a key, a key an identifier, an endpoint both.  Two parts
    are in scope when they start within ``scope`` characters.  As spans of a kind
    do not overlap, only so many neighbours in the order can be that near, and
    each part is compared with those alone.
    """
    reach = sum(scope // least + 1 for least in SHORTEST.values())
    weak_from = len(STRONG)

    def near(part: Column, at: Column, kinds: tuple[str, ...]) -> Column:
        around = F.slice(parts, F.greatest(at - reach, F.lit(0)) + 1, F.lit(2 * reach + 1))
        ranks = [KINDS.index(kind) for kind in kinds]
        return F.exists(around, lambda x: x["rank"].isin(ranks) & (F.abs(x["start"] - part["start"]) <= scope))

    def keep(part: Column, at: Column) -> Column:
        kind = part["rank"]
        return (
            (kind < weak_from)
            | ((kind == KINDS.index("account")) & near(part, at, KEYS))
            | ((kind == KINDS.index("secret")) & near(part, at, IDENTIFIERS))
            | ((kind == KINDS.index("endpoint")) & near(part, at, KEYS) & near(part, at, IDENTIFIERS))
        )

    return F.filter(parts, keep)


def find_secrets(documents: DataFrame, scope: int = 300, text_column: str = "text") -> DataFrame:
    """All documents with ``secrets``: an array of (kind, start, end).

    Starts and ends are code points of the text, ends exclusive, ordered by start
    and then by kind as in KINDS.  Spans of different kinds may overlap.

    A NULL or empty text has no secrets.  Whole texts are searched, of any
    length.  Rows are judged one by one, so repeated rows and NULL ids need no
    care.  An input column named secrets is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    spans = F.array_sort(F.concat(*(_spans(text, kind) for kind in KINDS)))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(
        _linked(F.col("secrets"), scope),
        lambda x: F.struct(F.get(names, x["rank"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end")),
    )
    return documents.withColumn("secrets", spans).withColumn("secrets", named)


def redact(documents: DataFrame, mask: str = "[REDACTED]", text_column: str = "text") -> DataFrame:
    """Replace every span in ``secrets`` by a mask; overlapping spans get one."""
    text, blocks = F.col(text_column), _in_blocks(F.col("secrets"))
    ends = F.aggregate(
        blocks,
        F.array(F.lit(0)),
        lambda done, block: F.concat(
            done, F.array(F.greatest(F.element_at(done, -1), F.array_max(F.transform(block, lambda x: x["end"]))))
        ),
    )
    no_pieces = F.array().cast("array<string>")

    def mask_block(block: Column, start: Column, end: Column) -> Column:
        """The text from the end of the spans before the block to the end of its own."""
        part = F.substring(text, start + 1, end - start)

        def step(state: Column, span: Column) -> Column:
            begin = span["start"] - start
            gap = F.substring(state["part"], state["at"] + 1, begin - state["at"])
            added = F.when(begin >= state["at"], F.array(gap, F.lit(mask))).otherwise(no_pieces)
            return F.struct(
                F.greatest(state["at"], span["end"] - start).alias("at"),
                F.concat(state["pieces"], added).alias("pieces"),
                state["part"].alias("part"),
            )

        first = F.struct(F.lit(0).alias("at"), no_pieces.alias("pieces"), part.alias("part"))
        return F.aggregate(block, first, step, lambda state: F.array_join(state["pieces"], ""))

    places = F.arrays_zip(blocks.alias("block"), F.slice(ends, 1, F.size(blocks)).alias("start"), F.slice(ends, 2, F.size(blocks)).alias("end"))
    masked = F.array_join(F.transform(places, lambda x: mask_block(x["block"], x["start"], x["end"])), "")
    rest = F.substring(text, F.element_at(ends, -1) + 1, F.length(text))
    return documents.withColumn(text_column, F.when(F.size("secrets") > 0, F.concat(masked, rest)).otherwise(text))
