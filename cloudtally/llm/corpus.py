"""Shared helpers of the corpus operators: reading tables, counting words, storing intermediate results."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.session import scratch_path

# Words are maximal runs of characters other than the ASCII space and \t \n \v \f \r.
SEPARATORS = r"[ \t-\r]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """A table that a data folder may lack."""
    try:
        return read(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    Later steps then depend on files that every executor can read, so a lost
    executor costs no more than its running tasks. The files stay until the
    session's work folder is cleared, since the returned DataFrame reads them.
    """
    path = scratch_path(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def quoted(name: str) -> str:
    """A column name that may hold dots or backticks, as ``F.col`` wants it."""
    return "`" + name.replace("`", "``") + "`"
