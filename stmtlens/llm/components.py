"""Connected components of a graph given as a table of links, with DataFrame joins only.

Alternates the two "star" steps of Kiveris et al., "Connected Components in MapReduce and
Beyond": each moves links towards the smallest id in reach, so a chain of n nodes takes about
log n rounds. A node's smallest neighbour is found by an aggregate, which combines before it
shuffles, and is joined back to the links, where Spark splits a hot node's partition.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtlens.sources.shared import shared_folder


def keep(df: DataFrame) -> DataFrame:
    """The frame's rows written to the shared checkpoint folder and read from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """The frame's rows as a table in the shared checkpoint folder, whose size Spark then knows."""
    path = f"{shared_folder(df.sparkSession)}/{uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _towards_least(links: DataFrame) -> DataFrame:
    """For each node a: links from its neighbours b to the least of a and all its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each node of the links (a, b); component is its group's least id.

    Ids may be of any type that orders. Repeated links, loops and links in both directions do
    no harm; links with a null end are ignored. Nodes without a link to another are absent.
    """
    links = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        large = _towards_least(both).where("b > a and b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        small = _towards_least(large)
        links = keep(small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least")).distinct())
