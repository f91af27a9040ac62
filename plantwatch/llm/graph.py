"""Connected components of a graph too large for one machine, and what else keeps large tables in their place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.workspace import fresh_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
REMAINDERS = 1 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: it is computed once and outlives lost executors.

    What was shuffled for it isn't needed again, so Spark drops those files with the write.
    """
    spark, folder = df.sparkSession, fresh_dir(df.sparkSession, name)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def sift(rows: DataFrame, keys: DataFrame, column: str, inside: bool) -> DataFrame:
    """``rows`` whose ``column`` may be among ``keys``, or, unless ``inside``, those for which that is ruled out.

    Only remainders of the keys' hashes are compared, at most REMAINDERS of
    them, which are broadcast. So large rows that a join doesn't concern need
    not be moved for it.
    """
    remainder = F.pmod(F.xxhash64(column), F.lit(REMAINDERS)).alias("_remainder")
    found = F.broadcast(keys.select(remainder).distinct())
    return rows.select("*", remainder).join(found, "_remainder", "left_semi" if inside else "left_anti").drop("_remainder")


def _renamed(node: Column) -> Column:
    """A one-to-one map of 64-bit integers that changes their order."""
    for shift in (lambda x: F.shiftleft(x, 13), lambda x: F.shiftrightunsigned(x, 7), lambda x: F.shiftleft(x, 17)):
        node = node.bitwiseXOR(shift(node))
    return node


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``, where the root is the component's smallest node.

    Each round maps every node to the smallest of itself and its neighbours, and
    goes on with the edges between the nodes mapped to, until none are left. Two
    rounds in one order reduce a star to its centre; a new order after them keeps
    long chains from shrinking node by node. What a round joins is stored, which
    lets Spark split a node with very many edges over several tasks. Nodes are
    integers; loops, repeated edges and either direction are fine, rows with a
    null are ignored.
    """
    pairs = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null")
    alone = pairs.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    links = stored(pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    found, rounds = None, 0
    while not links.isEmpty():
        name = _renamed if rounds % 2 == 0 else (lambda node: node)
        around = links.union(links.select("b", "a")).toDF("node", "other")
        step = stored(around.groupBy("node").agg(F.min(name(F.col("other"))).alias("other"))
                      .select("node", F.least("other", name(F.col("node"))).alias("next")), "components")
        ends = links.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b").where("x != y")
        links = stored(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "components")
        found = step if found is None else (
            found.withColumnRenamed("next", "node_now").join(step.withColumnRenamed("node", "node_now"), "node_now", "left")
            .select("node", F.coalesce("next", name(F.col("node_now"))).alias("next")))
        rounds += 1
    if found is None:
        return alone.distinct()
    found = stored(found, "components")
    least = found.groupBy("next").agg(F.min("node").alias("root"))
    return found.join(least, "next").select("node", "root").union(alone).groupBy("node").agg(F.min("root").alias("root"))
