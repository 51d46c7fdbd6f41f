"""Find pattern matches with their places, as array columns built from SQL functions alone.

Places are code points from 0 with an exclusive end. The text between matches
comes from ``split`` and the matches from ``regexp_extract_all``; adding up their
lengths gives each match's place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SPAN = "struct<rank:int,kind:string,start:int,end:int,value:string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, although a function of array elements may read it for each element."""
    return F.transform(F.array(value), use)[0]


def scan(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` makes of each item and the state that the items before it left; ``kind`` is its SQL type.

    ``step`` returns the next state and the result. Results are gathered in runs of
    about the square root of their number, as adding to an array copies it.
    """
    def gather(part: Column, state: Column) -> Column:
        def add(done: Column, item: Column) -> Column:
            following, result = step(done["state"], item)
            return F.struct(following.alias("state"), F.concat(done["results"], F.array(result)).alias("results"))
        return F.aggregate(part, F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("results")), add)

    def in_runs(items: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(items))).cast("int")

        def add(done: Column, first: Column) -> Column:
            return once(gather(F.slice(items, first, length), done["state"]), lambda run: F.struct(
                run["state"].alias("state"), F.concat(done["runs"], F.array(run["results"])).alias("runs")))

        begin = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("runs"))
        return F.aggregate(F.sequence(F.lit(1), F.size(items), length), begin, add, lambda done: F.flatten(done["runs"]))

    return once(items, lambda i: F.when(F.size(i) > 0, in_runs(i)).otherwise(F.array().cast(f"array<{kind}>")))


def find_spans(text: Column, rank: int, kind: str, pattern: str, value_group: int = 0) -> Column:
    """All leftmost, non-overlapping matches; ``value`` is the given group's text."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))

    def place(at: Column, part: Column) -> tuple[Column, Column]:
        begin = at + part["gap"]
        end = begin + F.coalesce(part["length"], F.lit(0))
        return end, F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"),
                             part["value"].alias("value"))

    parts = F.arrays_zip(gaps.alias("gap"), whole.alias("length"), values.alias("value"))
    spans = F.filter(scan(parts, F.lit(0), place, SPAN), lambda s: s["value"].isNotNull())  # no match follows the last gap
    return F.when(text.rlike(pattern), spans).otherwise(no_spans())


FAR = 1 << 30


def with_neighbours(spans: Column, groups: dict[str, Callable[[Column], Column]]) -> Column:
    """The spans by place, as ``span``, with how far others reach towards them.

    ``before_<group>`` is the last end of the group's spans that come before, and
    ``after_<group>`` the first start of those that come after; far away if there are none.
    """
    ends = ", ".join(f"before_{g}:int" for g in groups)
    starts = ", ".join(f"after_{g}:int" for g in groups)

    def forward(state: Column, s: Column) -> tuple[Column, Column]:
        following = F.struct(*[F.when(belongs(s["span"]), F.greatest(state[f"before_{g}"], s["span"]["end"]))
                               .otherwise(state[f"before_{g}"]).alias(f"before_{g}") for g, belongs in groups.items()])
        return following, F.struct(s["span"].alias("span"), *[state[f"before_{g}"].alias(f"before_{g}") for g in groups])

    def backward(state: Column, s: Column) -> tuple[Column, Column]:
        following = F.struct(*[F.when(belongs(s["span"]), s["span"]["start"]).otherwise(state[f"after_{g}"])
                               .alias(f"after_{g}") for g, belongs in groups.items()])
        return following, F.struct(s["span"].alias("span"), *[s[f"before_{g}"].alias(f"before_{g}") for g in groups],
                                   *[state[f"after_{g}"].alias(f"after_{g}") for g in groups])

    placed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s.alias("span"))))
    none_before = F.struct(*[F.lit(-FAR).alias(f"before_{g}") for g in groups])
    none_after = F.struct(*[F.lit(FAR).alias(f"after_{g}") for g in groups])
    seen = scan(placed, none_before, forward, f"struct<span:{SPAN}, {ends}>")
    return F.reverse(scan(F.reverse(seen), none_after, backward, f"struct<span:{SPAN}, {ends}, {starts}>"))


def lies_within(neighbour: Column, group: str, distance: int) -> Column:
    """Whether a span of the group is at most so many characters away; -1 asks for spans that overlap."""
    return ((neighbour[f"before_{group}"] >= neighbour["span"]["start"] - distance)
            | (neighbour[f"after_{group}"] <= neighbour["span"]["end"] + distance))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def listed(spans: Column, first: str = "start", second: str = "rank") -> Column:
    """The spans as kind:start:end, ordered and joined by commas."""
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
        s[first].alias("a"), s[second].alias("b"), s["end"].alias("end"), s["kind"].alias("kind"),
        s["start"].alias("start"))))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
