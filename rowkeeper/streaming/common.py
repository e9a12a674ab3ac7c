"""Stream sources and small helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from rowkeeper.spec import STAGED


def feed_stream(spark: SparkSession, folder: str, name: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed's files in ``folder``: ``<name>*.parquet``, each a file or a folder of part files."""
    reader = spark.readStream.schema(STAGED[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def run_to_end(writer) -> None:
    """Process everything available now, then stop (the batch twin's view of the feed)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
