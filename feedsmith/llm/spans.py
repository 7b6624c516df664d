"""Where patterns match in texts, with SQL functions only.

A span is a struct ``kind, start, end, found, before``: code point offsets (end
exclusive), the matching text and up to ``CONTEXT`` characters that precede it
since the last match.

Everything that runs along a text, such as the length of all before a match, is
worked out in blocks of about the square root of the number of matches.  An
aggregate over all of them would copy its result once for each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsmith.llm.quality_rules import bound

CONTEXT = 64
SPANS = "array<struct<kind:string,start:int,end:int,found:string,before:string>>"


def in_blocks(size: Column, block: Callable[[Column, Column], Column], none: Column) -> Column:
    """An array of ``block(first, width)`` for blocks that cover 1 to ``size``;
    ``none`` if ``size`` is 0."""
    width = F.ceil(F.sqrt(size)).cast("int")
    return F.when(size > 0, F.transform(F.sequence(F.lit(1), size, width), lambda first: block(first, width))).otherwise(none)


def running(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Each whole number combined with all before it and 0."""
    def block(numbers: Column) -> Callable[[Column, Column], Column]:
        return lambda first, width: bound(F.slice(numbers, first, width), lambda part: bound(
            F.aggregate(F.slice(numbers, F.lit(1), first - 1), F.lit(0), add),
            lambda before: F.transform(part, lambda _, i: F.aggregate(F.slice(part, F.lit(1), i + 1), before, add))))

    return bound(numbers, lambda n: F.flatten(in_blocks(F.size(n), block(n), F.array().cast("array<array<int>>"))))


def spans(text: Column, kind: str, pattern: str, guard: Column | None = None) -> Column:
    """All leftmost, non-overlapping matches of a pattern that cannot match
    nothing.  Texts that fail ``guard``, a cheap test that every text with a
    match passes, are not searched.

    The offsets follow from the lengths of the matches and of what lies
    between them.
    """
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.zip_with(between, matches, lambda gap, found: F.struct(gap.alias("gap"), found.alias("found"))),
                     lambda pair: pair["found"].isNotNull())

    def placed(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["found"])), lambda a, b: a + b)
        return F.zip_with(pairs, ends, lambda pair, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(pair["found"])).alias("start"), end.alias("end"), pair["found"].alias("found"),
            F.right(pair["gap"], F.lit(CONTEXT)).alias("before")))

    every = bound(pairs, placed).cast(SPANS)
    return F.when(F.lit(True) if guard is None else guard, every).otherwise(F.array().cast(SPANS))


def written(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ordered(found: Column, kinds: list[str], by_start: bool) -> Column:
    """Spans by start, then kind in the order of ``kinds``; or by kind, then start."""
    def key(s: Column) -> Column:
        kind = F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("k")
        first = [s["start"].alias("s"), kind] if by_start else [kind, s["start"].alias("s")]
        return F.struct(*first, s["end"].alias("e"), s.alias("span"))

    return F.transform(F.array_sort(F.transform(found, key)), lambda s: s["span"])


def of_kinds(found: Column, kinds: list[str]) -> Column:
    return F.filter(found, lambda s: s["kind"].isin(kinds))


def replaced(text: Column, found: Column, mark: str) -> Column:
    """The text with each span, given by rising start, replaced by ``mark``.  What a
    span shares with one before it is not marked twice."""
    def masked(reached: Column) -> Column:
        """``reached``: how far each span and those before it reach."""
        def before(i: Column) -> Column:
            return F.coalesce(F.get(reached, i - 2), F.lit(0))

        def block(first: Column, width: Column) -> Column:
            begin, stop = before(first), F.get(reached, F.least(first + width - 2, F.size(reached) - 1))

            def one(part: Column, s: Column, at: Column) -> Column:
                gap = F.substring(part, at - begin + 1, F.greatest(s["start"] - at, F.lit(0)))
                return F.when(s["end"] > at, F.concat(gap, F.when(s["start"] >= at, mark).otherwise(""))).otherwise("")

            return bound(F.substring(text, begin + 1, stop - begin), lambda part: F.array_join(F.transform(
                F.slice(found, first, width), lambda s, i: one(part, s, before(first + i))), ""))

        blocks = in_blocks(F.size(reached), block, F.array().cast("array<string>"))
        return F.concat(F.array_join(blocks, ""), F.substring(text, before(F.size(reached) + 1) + 1, F.length(text)))

    return bound(running(F.transform(found, lambda s: s["end"]), lambda a, b: F.greatest(a, b)), masked)
