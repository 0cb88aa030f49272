"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.plans.quality.deliveries import classify_pit_stop_lines
from lapledger.streaming.job import CATCH_UP_TRIGGER, Pace, StreamJob


def ingest_pit_stop_files(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Ingest pit-stop files into a typed table exactly once, quarantining invalid lines.

    Valid lines go to the ``pit_stops`` table, and invalid ones to ``quarantine`` with their verdict
    and raw text. Returns every line's verdict and values, read from both tables.
    """
    job = StreamJob(spark, folder, pace)
    lines = classify_pit_stop_lines(job.feed(source, "csv_files"))
    lineage_cols = ["file_id", "line_no"]
    value_cols = ["race_id", "driver_id", "duration"]
    is_valid = F.col("verdict") == "ok"
    outputs = job.append(
        pit_stops=lines.filter(is_valid).select(*lineage_cols, *value_cols),
        quarantine=lines.filter(~is_valid).select(*lineage_cols, "verdict", "line"),
    )
    valid_df = outputs["pit_stops"].select(
        *lineage_cols, F.lit("ok").alias("verdict"), *value_cols
    )
    return valid_df.unionByName(
        outputs["quarantine"].drop("line"), allowMissingColumns=True
    )
