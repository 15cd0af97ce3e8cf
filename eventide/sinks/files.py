"""File sinks: delimited text and declared tables.

``write_delimited`` renders each row as one line -- fields joined by ``sep``,
a null field written as nothing, no quoting, no header -- and writes the lines
as text, so the file holds exactly those bytes.  Values must not contain the
separator or line separator (nothing is escaped).  ``single_file`` gathers the
output into one file, and is meant for small results such as reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def delimited_lines(df: DataFrame, sep: str = ",", columns: Sequence[str] | None = None) -> DataFrame:
    """One ``line`` per row: the fields as text joined by ``sep``, null as empty."""
    cols = list(columns) if columns else df.columns
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return df.select(F.concat_ws(sep, *fields).alias("line"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", line_sep: str = "\n",
                    mode: str = "errorifexists", single_file: bool = False,
                    columns: Sequence[str] | None = None) -> None:
    """Write ``df`` as delimited text under ``path`` (``mode`` as in Spark writers)."""
    lines = delimited_lines(df, sep, columns)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).option("lineSep", line_sep).text(path)


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """The lines of the text files under ``path`` as ``line``."""
    return spark.read.option("lineSep", line_sep).text(path).withColumnRenamed("value", "line")


def declare_csv_table(spark: SparkSession, name: str, schema_ddl: str, location: str,
                      sep: str = ",") -> None:
    """Declare a catalog table of delimited text at ``location`` with a fixed schema.

    Text is written and read as is: no trimming of leading or trailing spaces.
    Null is stored as ``\\N`` so that it stays distinct from empty text.
    """
    spark.sql(f"""
        CREATE TABLE {name} ({schema_ddl}) USING csv
        OPTIONS (sep '{sep}', header 'false', ignoreLeadingWhiteSpace 'false',
                 ignoreTrailingWhiteSpace 'false', nullValue '\\\\N')
        LOCATION '{location}'""")


def insert_by_position(spark: SparkSession, table: str, query: DataFrame) -> None:
    """Append ``query`` into ``table`` matching columns by position, not by name."""
    query.write.insertInto(table, overwrite=False)
