"""Column expressions for long arrays, in time that grows little faster than their length.

An aggregate that appends to an array copies it with every element.  Here arrays
are worked on in blocks, so only a block is copied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it, also in lambda functions."""
    return F.transform(F.array(value), body)[0]


def in_blocks(array: Column) -> Column:
    """The elements in arrays of up to :data:`BLOCK`."""
    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK))
        return F.when(F.size(whole) > 0, F.transform(starts, lambda at: F.slice(whole, at, BLOCK))).otherwise(F.array())

    return let(array, cut)


def running(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's integers, all before it put together by ``add``, from 0; one more entry holds them all."""
    zero, none = F.lit(0), F.array().cast("array<int>")

    def scan(values: Column, start: Column) -> Column:
        step = lambda done, x: F.struct(add(done["at"], x).alias("at"), F.concat(done["before"], F.array(done["at"])).alias("before"))
        return F.aggregate(values, F.struct(start.alias("at"), none.alias("before")), step, lambda done: done["before"])

    def both(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, add))
        return F.flatten(F.zip_with(blocks, scan(totals, zero), scan))

    return let(in_blocks(F.concat(numbers, F.array(zero))), both)
