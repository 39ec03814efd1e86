"""What changed between two states of a table that has no key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.lookup import bounded_broadcast
from meterline.session import work_root

_LOW_HALF = (1 << 32) - 1


def row_differences(before: DataFrame, after: DataFrame, blocks: Sequence[str] = ()) -> DataFrame:
    """The rows that ``after`` has more or fewer of than ``before``.

    Each such row comes once, with ``added``: how many more copies there are, or,
    below zero, how many fewer. Columns are matched by name and must be the
    same in both; nulls are equal to each other.

    ``blocks`` are columns with few values, such as a month, by which the states
    are first compared as a whole where they are read. Only the rows of blocks
    that differ are sent over the network and compared one by one.
    """
    names = before.columns
    if sorted(map(str.lower, names)) != sorted(map(str.lower, after.columns)):
        raise ValueError(f"the states have different columns: {names} and {after.columns}")
    both = before.withColumn("__side", F.lit(-1)).unionByName(after.withColumn("__side", F.lit(1)))
    if blocks:
        both = both.withColumn("__block", F.xxhash64(*blocks))
        both = both.join(bounded_broadcast(_differing_blocks(both, names)), "__block", "left_semi")
    return both.groupBy(*names).agg(F.sum("__side").alias("added")).where("added != 0")


def _differing_blocks(both: DataFrame, names: Sequence[str]) -> DataFrame:
    """The blocks whose rows, taken together, have other hashes on one side.

    A block is the same if the sums of two hashes are, whatever the order of
    its rows. The second hash starts from another value, so a chance match of
    both is out of the question. Halves are summed, as whole hashes would
    overflow; a sum that still does is null, and its block counts as different.
    """
    hashes = [F.xxhash64(*names), F.xxhash64(F.lit(1), *reversed(names))]
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(_LOW_HALF)))]
    sums = [F.try_sum(F.col("__side") * half) for half in (F.lit(1), *halves)]
    same = F.lit(True)
    for total in sums:
        same = same & F.coalesce(total == 0, F.lit(False))
    work_root(both.sparkSession)  # names the shared folder for the checkpoint
    return both.groupBy("__block").agg(same.alias("__same")).where("NOT __same").select("__block").checkpoint()
