"""Connected components of a link table, by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (two long columns ``a``, ``b``); equal roots mean connected.

    Each pass maps every node to whichever of itself and its neighbours has the smallest hash,
    renames the links by that mapping and drops loops and repeats, which removes a constant share
    of the nodes. The mappings are then followed from the last back to the first. Everything stays
    in stored tables; no links, not even one component's, are gathered in a task.
    """
    links = stored(links.select("a", "b").filter(F.col("a") != F.col("b")).distinct(), "links")
    mappings = []
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        seed = F.lit(len(mappings))
        nearest = F.least(*[F.struct(F.xxhash64(seed, c).alias("h"), F.col(c).alias("to")) for c in ("a", "b")])
        mapping = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min(nearest)["to"].alias("root")), "link-roots")
        mappings.append(mapping)
        to_a = mapping.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        to_b = mapping.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        renamed = links.join(to_a, "a").join(to_b, "b").filter(F.col("ra") != F.col("rb"))
        links = stored(renamed.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    if not mappings:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = mapping.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return stored(roots, "components")
