"""Enrichment joins: network timings and per-location memory.

Both side tables grow with the log, so nothing is forced into a broadcast;
adaptive execution switches to a broadcast only when a side turns out small.
Execution id 0 means "no location detail" and can hold a tenth of the log; it
never matches, so in the join those rows get keys of their own, which spread them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIB = 1048576

NETWORK_KEYS = ("host", "port", "network_message_id", "connection_id")


def with_network_io(statements: DataFrame, network_io: DataFrame) -> DataFrame:
    """Add ``server_duration`` by a left join on host, port, message and connection.

    A statement with several matching network rows appears once per match (the
    report counts each); one without a match appears once with NULL.
    """
    net = network_io.select(
        F.col("host").alias("_n_host"),
        F.col("port").alias("_n_port"),
        F.col("message_id").alias("_n_message_id"),
        F.col("connection_id").alias("_n_connection_id"),
        F.col("server_duration"),
    )
    cond = (
        (F.col("host") == F.col("_n_host"))
        & (F.col("port") == F.col("_n_port"))
        & (F.col("network_message_id") == F.col("_n_message_id"))
        & (F.col("connection_id") == F.col("_n_connection_id"))
    )
    joined = statements.join(net, cond, "left")
    return joined.drop("_n_host", "_n_port", "_n_message_id", "_n_connection_id")


def location_peaks(locations: DataFrame) -> DataFrame:
    """Peak (largest non-NULL) memory per execution, host and port."""
    return locations.groupBy("statement_execution_id", "execution_host", "execution_port").agg(
        F.max("memory_size").alias("peak_memory")
    )


def location_summary(locations: DataFrame) -> DataFrame:
    """One ordered text per execution id other than 0.

    Items read ``'<peak MiB rounded half up> MB (host:port)'``, largest
    unrounded peak first, ties by host then port, joined by ``;``.  Items with
    a NULL part are skipped; an id with no item gets NULL.

    The samples are shuffled once, by execution id; the peaks per location and
    the summary per execution then both run inside that partitioning.  Id 0,
    which may hold many rows, is dropped before the shuffle.
    """
    by_execution = locations.where(F.col("statement_execution_id") != 0).repartition("statement_execution_id")
    peaks = location_peaks(by_execution)
    peak, host, port = F.col("peak_memory"), F.col("execution_host"), F.col("execution_port")
    mib = F.round(peak.cast("decimal(38,0)") / MIB, 0).cast("decimal(38,0)").cast("string")
    text = F.concat(mib, F.lit(" MB ("), host, F.lit(":"), port.cast("string"), F.lit(")"))
    item = F.when(
        peak.isNotNull() & host.isNotNull() & port.isNotNull(),
        F.struct((-peak).alias("order"), host.alias("host"), port.alias("port"), text.alias("text")),
    )
    items = peaks.groupBy("statement_execution_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    summary = F.when(F.size("items") > 0, F.array_join(F.transform("items", lambda x: x["text"]), ";"))
    return items.select("statement_execution_id", summary.alias("location_statistics"))


def with_locations(statements: DataFrame, summary: DataFrame) -> DataFrame:
    """Add ``location_statistics`` by execution id; id 0 never matches.

    The log is read once. Rows with id 0 join on a number made from their other
    ids, so they are dealt over all tasks; the id itself keeps them from matching.
    Where the location history is large and the selected statements are few, Spark
    filters the history with a Bloom filter of their keys before it is shuffled.
    """
    of = F.col("statement_execution_id")
    spread = F.xxhash64("network_message_id", "connection_id", "start_time")
    keyed = statements.withColumn("_location_key", F.when(of != 0, of).otherwise(spread))
    side = summary.select(F.col("statement_execution_id").alias("_location_id"), "location_statistics")
    matches = (F.col("_location_key") == F.col("_location_id")) & (of != 0)
    return keyed.join(side, matches, "left").drop("_location_key", "_location_id")
