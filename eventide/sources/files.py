"""File sources: delimited text under a declared schema, and plain text lines.

Schemas are always given, never inferred.  CSV columns bind by position, so a
reader that needs only some positions reads the full schema and selects the
columns it needs (a shorter schema would bind the leading positions instead).
Text keeps its spaces and case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = False, sep: str = ",",
             **options: str) -> DataFrame:
    """Delimited text files (one file, a folder or a glob) under ``schema``.

    An empty field reads as null.  With ``header`` the first line of each file
    is skipped.  A line that does not fit the schema fails the job.
    """
    reader = spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep)
    for k, v in {**CSV_TEXT_OPTIONS, **options}.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def register_csv_table(spark: SparkSession, name: str, path: str, schema: str, header: bool = False,
                       sep: str = ",") -> DataFrame:
    """Read delimited text under ``schema`` and register it as temp view ``name``."""
    df = read_csv(spark, path, schema, header=header, sep=sep)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def declare_csv_directory(spark: SparkSession, name: str, folder: str, schema_ddl: str,
                          sep: str = ",") -> DataFrame:
    """Declare every delimited file in ``folder`` as one typed view ``name`` and scan it."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} ({schema_ddl}) USING csv
        OPTIONS (path '{folder}', sep '{sep}', header 'false', mode 'FAILFAST',
                 ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')""")
    return spark.table(name)


def read_csv_stream(spark: SparkSession, folder: str, schema: str, header: bool = False,
                    max_files_per_trigger: int | None = None, sep: str = ",") -> DataFrame:
    """Delimited text files in ``folder`` replayed as a typed stream, file by file."""
    reader = (spark.readStream.schema(schema).option("header", str(header).lower()).option("sep", sep)
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)
