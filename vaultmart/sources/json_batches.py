"""Writing raw records out as JSON-array batch files in date folders.

Rows are numbered within their load date (the sequence operator spreads dates
that are too large for a task) and cut into files of at most ``rows_per_file``
elements, the fewest files possible.  Each file is assembled by Spark from a
bounded group of rows and written by the executor that holds it through the
Arrow file-system layer (local, HDFS, S3, GCS, ...), so no file list or content
passes through the driver.  A retried task rewrites the same files with the same
content.

Files are first written under a folder whose name begins with ``_``, which
readers pass over, and moved to ``<root>/<dataset>/YYYY/MM/DD/batch_<n>.json``
when all are complete: a stopped write leaves nothing to be read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.operators.sequence import ordered_sequence
from vaultmart.sources import tables
from vaultmart.sources.landing import is_json_document

ROWS_PER_FILE = 10_000


def plan_batches(raw: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Assign every parseable raw row to (load_day, file_no); fewest files, none over the limit."""
    valid = raw.where(is_json_document(F.col("raw_data"))).select(
        F.to_date("load_ts").alias("load_day"), "raw_data", "file_name"
    )
    numbered = ordered_sequence(valid, ["load_day"], ["file_name", "raw_data"], seq_col="_n")
    return numbered.select(
        "load_day",
        ((F.col("_n") - 1) / F.lit(rows_per_file)).cast("bigint").alias("file_no"),
        "raw_data",
    )


def _write_files(rows) -> None:
    """Write each (path, value) row as one file; runs inside executors."""
    import pyarrow.fs as pafs

    for row in rows:
        # Arrow knows S3 by another scheme than Hadoop.
        fs, path = pafs.FileSystem.from_uri(row["path"].replace("s3a://", "s3://", 1))
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(path) as out:
            out.write(row["value"].encode("utf-8"))


def write_json_batches(
    raw: DataFrame, root: str, dataset: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write the records as JSON-array files; returns one row per file (file_path, load_day, records).

    Files of the same dataset, date and number that are there already are an error.
    """
    aside = f"{root.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    planned = plan_batches(raw, rows_per_file)
    name = F.format_string(
        "%s/%s/batch_%05d.json", F.lit(dataset), F.date_format("load_day", "yyyy/MM/dd"), F.col("file_no")
    )
    files = planned.groupBy("load_day", "file_no").agg(
        F.concat(F.lit("["), F.concat_ws(",", F.collect_list("raw_data")), F.lit("]")).alias("value")
    )
    files.select(F.concat(F.lit(f"{aside}/"), name).alias("path"), "value").foreachPartition(_write_files)
    if tables.path_exists(raw.sparkSession, f"{aside}/{dataset}"):  # else there was nothing to write
        tables.publish(raw.sparkSession, f"{aside}/{dataset}", f"{root.rstrip('/')}/{dataset}")
    return planned.groupBy("load_day", "file_no").agg(F.count(F.lit(1)).alias("records")).select(
        name.alias("file_path"), "load_day", "records"
    )
