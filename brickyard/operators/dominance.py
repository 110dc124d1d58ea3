"""Count, for every row, how many others it beats by most of three orders, without pairing rows.

Each order is first turned into ranks. To count the rows that come later in two orders,
the ranks of the first are split by their binary digits: a later rank shares the leading
digits of an earlier one, then has a 1 where that has a 0. Rows that share the leading
digits form a group, in which a running count along the second order gives the answer.
For three orders two of them are split so. A row takes part in as many groups as the
square of the digits of the row count, where pairing would grow with the count itself.

A row is ahead in at least two orders of three as often as it is ahead in each two of
them, less twice the times it is ahead in all three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from brickyard.operators.numbering import number_rows

BLOCK_DIGITS = 16            # running counts go through blocks of 2 ** 16 ranks


def _split(rank: str, place: Column) -> tuple[Column, Column]:
    """The digits above ``place``, and the digit there."""
    above = F.floor(F.col(rank) / F.pow(F.lit(2.0), place + 1)).cast("long")
    digit = F.pmod(F.floor(F.col(rank) / F.pow(F.lit(2.0), place)), F.lit(2)).cast("int")
    return above, digit


def _memberships(places: Column) -> Column:
    """The digit groups of a row: which orders they split, where, and along which order they count."""
    def entry(kind: int, weight: int, along: str, one: tuple, other: tuple, place: Column, second: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), place.alias("place"), one[0].alias("above"), second.alias("second_place"),
                        other[0].alias("second_above"), F.col(along).alias("along"), F.lit(weight).alias("weight"),
                        one[1].alias("digit"), other[1].alias("second_digit"))

    def by_two(kind: int, split: str, along: str) -> Column:
        def at(place: Column) -> Column:
            above, digit = _split(split, place)
            return entry(kind, 1, along, (above, digit), (F.lit(0).cast("long"), digit), place, F.lit(0))
        return F.transform(places, at)

    by_three = F.flatten(F.transform(places, lambda p: F.transform(
        places, lambda q: entry(3, -2, "__rank2", _split("__rank0", p), _split("__rank1", q), p, q))))
    every = F.concat(by_two(0, "__rank0", "__rank1"), by_two(1, "__rank0", "__rank2"), by_two(2, "__rank1", "__rank2"), by_three)
    return F.explode(F.filter(every, lambda e: e["digit"] == e["second_digit"]))


def _count_later(members: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``later``: the rows with digit 1 that follow along the group's order."""
    members = members.withColumn("block", F.floor(F.col("along") / (1 << BLOCK_DIGITS)))
    within = Window.partitionBy(*keys, "block").orderBy(F.desc("along")).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (members.groupBy(*keys, "block").agg(F.sum("digit").alias("n"))
              .select(*keys, "block", F.coalesce(F.sum("n").over(across), F.lit(0)).alias("beyond")))
    return (members.withColumn("later", F.coalesce(F.sum("digit").over(within), F.lit(0)))
            .join(blocks, [*keys, "block"]).withColumn("later", F.col("later") + F.col("beyond")))


def majority_wins(rows: DataFrame, group: str, ident: str, orders: list[list[Column]]) -> DataFrame:
    """``group``, ``ident`` and ``wins``: the rows of the group that come later in at least two of three orders.

    Each order lists sort keys, the best row first; ties go to the smaller ``ident``, which
    is unique. No group of rows has to fit in one task.
    """
    first, second, third = orders
    ranked = rows
    for k, order in enumerate((first, second, third)):
        ranked = number_rows(ranked, [F.col(group), *order, F.col(ident)], f"__rank{k}", start=0)
    digits = max(1, (rows.count() - 1).bit_length())
    places = F.sequence(F.lit(0), F.lit(digits - 1))
    members = ranked.select(group, ident, _memberships(places).alias("member")).select(group, ident, "member.*")
    counted = _count_later(members, [group, "kind", "place", "above", "second_place", "second_above"])
    won = F.when(F.col("digit") == 0, F.col("weight") * F.col("later")).otherwise(0)
    return counted.groupBy(group, ident).agg(F.sum(won).cast("long").alias("wins"))
