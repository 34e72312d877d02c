"""Spans of pattern matches in whole texts, found with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 512  # matches added up at once, so that long lists aren't copied for each match


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where the body uses it for each element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sums_before(sizes: Column) -> Column:
    """For each number of an array, the sum of those before it."""
    def running(part: Column) -> Column:
        # Starts with 0, ends with the sum of the whole part.
        return F.aggregate(part, F.array(F.lit(0)), lambda sums, size: F.concat(
            sums, F.array(F.element_at(sums, -1) + size)))

    starts = F.when(F.size(sizes) > 0, F.sequence(F.lit(1), F.size(sizes), F.lit(BLOCK))).otherwise(
        F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda start: running(F.slice(sizes, start, BLOCK)))
    return let(blocks, lambda blocks: let(
        running(F.transform(blocks, lambda sums: F.element_at(sums, -1))), lambda before: F.flatten(F.transform(
            blocks, lambda sums, i: let(F.get(before, i), lambda first: F.transform(
                F.slice(sums, 1, F.size(sums) - 1), lambda x: x + first))))))


def find_all(text: Column, pattern: str, group: int = 0, around: int = 0) -> Column:
    """Every leftmost, non-overlapping match as (start, end, found, near), in code points, end exclusive.

    ``found`` is the text of ``group``, ``near`` up to ``around`` characters on
    either side, as far as the next match. The pattern must not match the
    empty text.
    """
    def spans(matches: Column, between: Column) -> Column:
        sizes = F.zip_with(matches, F.slice(between, 1, F.size(matches)), lambda match, gap: F.length(
            match["whole"]) + F.length(gap))
        near = F.zip_with(F.slice(between, 1, F.size(matches)), F.slice(between, 2, F.size(matches)), lambda x, y: (
            F.struct(F.length(x).alias("gap"), F.concat_ws(" ", F.right(x, F.lit(around)), F.left(
                y, F.lit(around))).alias("near"))))
        starts = F.zip_with(_sums_before(sizes), near, lambda before, x: F.struct(
            (before + x["gap"]).alias("start"), x["near"].alias("near")))
        return F.zip_with(starts, matches, lambda x, match: F.struct(
            x["start"].alias("start"), (x["start"] + F.length(match["whole"])).alias("end"),
            match["found"].alias("found"), x["near"].alias("near")))

    whole, found = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    matches = F.zip_with(whole, found, lambda x, y: F.struct(x.alias("whole"), y.alias("found")))
    return F.when(text.rlike(pattern), let(matches, lambda matches: let(
        F.split(text, pattern), lambda between: spans(matches, between)))).otherwise(
        F.array().cast("array<struct<start:int,end:int,found:string,near:string>>"))


def characters(text: Column) -> Column:
    """The characters of a text that isn't empty, one by one."""
    return F.split(text, "")  # in one pass, where taking each by its place would start from the beginning again


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the order given."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans by start, then by their kind's place in ``kinds``."""
    rank = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda x: F.struct(x["start"], F.array_position(rank, x["kind"]), x.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def mask_spans(text: Column, spans: Column, mark: str) -> Column:
    """The text with each span, in order of their starts, replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def cut(state: Column, span: Column) -> Column:
        between = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(between, F.lit(mark)))).otherwise(
                state["parts"]).alias("parts"),
            F.greatest(state["at"], span["end"]).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, cut, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1))))
