"""Writers: delimited text, record lines, sequence files, versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False,
                    null_text: str = "", files: int | None = None) -> None:
    """Write rows as ``sep``-joined text lines, replacing what ``path`` held.

    ``single_file`` writes exactly one file (one task writes everything, so
    keep it for small results); ``files`` caps the number of files by merging
    partitions without a shuffle.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns])
    out = df.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    elif files:
        out = out.coalesce(files)
    out.write.mode("overwrite").text(path)


def read_delimited(spark: SparkSession, path: str, names: list[str], sep: str = "\t") -> DataFrame:
    """Read lines written by :func:`write_delimited` back into string columns."""
    parts = F.split(F.col("value"), "\\Q" + sep + "\\E", -1)
    return spark.read.text(path).select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write two text columns as a Hadoop SequenceFile of ``Text`` keys and values."""
    df.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("k"),
              F.coalesce(F.col(value).cast("string"), F.lit("")).alias("v")) \
        .rdd.map(tuple).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read a SequenceFile of ``Text`` keys and values into two string columns."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, f"{key} string, {value} string", verifySchema=False)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath
