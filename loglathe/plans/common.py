"""Helpers shared by the domain jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglathe.session import scratch_path


def output_or_scratch(spark: SparkSession, output: str | None, name: str) -> str:
    """The given output folder, or a new one under the shared checkpoint folder."""
    return output if output else scratch_path(spark, name)


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared scratch folder and read back, for results that feed several outputs."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_split_outcome(parsed: DataFrame, ok: str, record_cols: list[str], reject_cols: list[str],
                        output: str, observation: Observation | None = None,
                        metrics: list | None = None) -> tuple[str, str]:
    """Write accepted rows and rejects of one parse in a single pass.

    Both land in one dataset partitioned by ``outcome``: ``outcome=record``
    is the typed table and ``outcome=reject`` the quarantine. One scan, one
    write job; the overwrite replaces any partial output of an earlier failed
    run, so rerunning never duplicates rows. Columns of rejects alone, such as the raw line, stay null in accepted rows. Named counts are gathered by the
    same job when an observation is given.
    """
    cols = list(dict.fromkeys(record_cols + reject_cols))
    kept = [c if c in record_cols else F.when(~F.col(ok), F.col(c)).alias(c) for c in cols]
    out = parsed.select(*kept, F.when(F.col(ok), F.lit("record")).otherwise(F.lit("reject")).alias("outcome"))
    if observation is not None:
        out = out.observe(observation, *metrics)
    out.write.mode("overwrite").partitionBy("outcome").parquet(output)
    return f"{output}/outcome=record", f"{output}/outcome=reject"
