"""Streaming ingestion of statement-log files into the statement table.

New files in the landing folder are read with the declared schema and
appended to a table partitioned by ``start_date``.  The file sink commits each
micro-batch in its own log and the checkpoint records which files were read,
so a stopped and restarted stream resumes after the last committed batch and
never writes a row twice.  Late rows are ordinary rows here: nothing is
dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stmtlens.sources.loads import with_start_date
from stmtlens.sources.tables import STATEMENTS_SCHEMA


def start_statement_log_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending the files arriving in ``landing`` to the table at ``table_path``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps polling.  ``checkpoint`` must be a shared folder that
    survives restarts.  Read the table with ``spark.read.parquet(table_path)``,
    which sees only committed batches.
    """
    reader = spark.readStream.format(fmt).schema(STATEMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = with_start_date(reader.load(landing))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("start_date")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
