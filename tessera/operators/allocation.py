"""First come, first served out of a limited supply: which requests can still be met in full."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import join_checked
from tessera.operators.ordering import OrderBy, with_running_sum
from tessera.session import stored


def allocate_in_turn(
    requests: DataFrame, supplies: DataFrame, item: str, order: Sequence[str], quantity: str, supply: str
) -> DataFrame:
    """``requests`` with ``delivered`` and ``left_after``, as if each item's requests were decided one at a time in ``order``.

    A request is met in full if its ``quantity`` (1 or more) is at most what is left of the item; otherwise it gets
    nothing, and what is left stays for later, smaller ones. ``order`` (no nulls) must tell an item's requests apart.
    ``supplies`` holds (``item``, ``supply``) once per item; an item that it does not name has none.

    Everything up to an item's first refusal follows from a running sum, which many tasks share however popular
    the item is. From then on less is left than that request wanted, so few deliveries can follow. They are
    found one per item and round, each by an aggregate: with quantities up to 3 that takes three rounds at most.
    """
    turn = F.struct(*order)
    asked = with_running_sum(requests, OrderBy.of(order), quantity, by=[item], name="_asked")
    supplied = supplies.select(item, F.col(supply).cast("long").alias("_supply"))
    known = F.coalesce("_supply", F.lit(0).cast("long"))
    asked = stored(join_checked(asked, supplied, item, "left").withColumn("_supply", known), "requests-in-turn")

    fits = F.col("_asked") <= F.col("_supply")
    met = F.coalesce(F.max(F.when(fits, F.col("_asked"))), F.lit(0))
    ends = asked.groupBy(item).agg((F.max("_supply") - met).alias("_left"), F.min(F.when(~fits, turn)).alias("_end"))
    ends = stored(ends.filter(F.col("_end").isNotNull()), "first-refusals")

    delivery = F.struct(turn.alias("turn"), F.col(quantity).alias("n"))
    rounds, undecided = [], ends.filter(F.col("_left") > 0)
    while not undecided.isEmpty():
        small = join_checked(asked, undecided, item).filter((turn > F.col("_end")) & (F.col(quantity) <= F.col("_left")))
        found = small.groupBy(item).agg(F.min(delivery).alias("_next"), F.max("_left").alias("_left"))
        found = found.select(item, "_next", (F.col("_left") - F.col("_next.n")).alias("_left"), F.col("_next.turn").alias("_end"))
        rounds.append(stored(found, "late-deliveries"))
        undecided = rounds[-1].drop("_next").filter(F.col("_left") > 0)

    # Fewer late deliveries than the largest quantity, so each item's list is short.
    none = asked.limit(0).select(item, delivery.alias("_next"))
    late = reduce(DataFrame.unionByName, [r.select(item, "_next") for r in rounds], none)
    late = late.groupBy(item).agg(F.collect_list("_next").alias("_late"))
    ends = ends.join(late, item, "left")
    decided = join_checked(asked, ends, item, "left")
    early = F.col("_end").isNull() | (turn < F.col("_end"))
    taken = F.aggregate(F.filter("_late", lambda x: x["turn"] <= turn), F.lit(0).cast("long"), lambda n, x: n + x["n"])
    return decided.select(
        *requests.columns,
        (early | F.coalesce(F.exists("_late", lambda x: x["turn"] == turn), F.lit(False))).alias("delivered"),
        F.when(early, F.col("_supply") - F.col("_asked")).otherwise(F.col("_left") - F.coalesce(taken, F.lit(0))).alias("left_after"),
    )
