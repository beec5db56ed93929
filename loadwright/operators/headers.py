"""Header checks of export files: mapping, required columns and the optional one-column repair.

All of it runs over the file catalog (one row per received file), with
higher-order array functions on the header list; no lines are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.sources.exports import mapped_headers, missing_names, unknown_names
from loadwright.sources.tables import read_table


def header_map(spark: SparkSession, folder: str) -> DataFrame:
    """One row per header of each file: its 1-based position, the text, and the stored name it maps to."""
    files = read_table(spark, folder, "export_files")
    pairs = F.arrays_zip(F.col("headers").alias("header"), mapped_headers("headers").alias("name"))
    return (files.select("file_id", F.posexplode(pairs).alias("pos", "pair"))
            .select(F.col("file_id").cast("bigint"), (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("pair.header").alias("header"), F.col("pair.name").alias("name")))


def check_headers(files: DataFrame) -> DataFrame:
    """Per file: the stored names missing from its headers, the unknown names, and acceptance."""
    mapped = mapped_headers("headers")
    return (files.select("file_id", missing_names(mapped).alias("missing"),
                         unknown_names(mapped).alias("unknown"))
            .withColumn("accepted", F.size("missing") == 0))


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's missing and unknown columns, and whether a load can accept it."""
    return check_headers(read_table(spark, folder, "export_files")).select(
        F.col("file_id").cast("bigint"), "missing", "unknown", "accepted")


def repair_column(spark: SparkSession, folder: str) -> DataFrame:
    """Files with exactly one missing and one unknown name are repaired by renaming that header."""
    checked = check_headers(read_table(spark, folder, "export_files"))
    one_each = (F.size("missing") == 1) & (F.size("unknown") == 1)
    return checked.select(
        F.col("file_id").cast("bigint"),
        F.when(~F.col("accepted") & one_each, F.col("unknown")[0]).alias("repaired_from"),
        F.when(~F.col("accepted") & one_each, F.col("missing")[0]).alias("repaired_to"),
        (F.col("accepted") | one_each).alias("accepted"))
