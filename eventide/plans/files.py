"""Jobs that read and write delimited text: declared CSV tables, SQL over them,
exports and inserts into a CSV-backed table.

Every reader takes its schema as an argument; columns bind by position and text
keeps its spaces and case.  Writers render lines with
``eventide.sinks.files.write_delimited`` (no quoting, null as an empty field).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_path
from eventide.sinks.files import declare_csv_table, insert_by_position, write_delimited
from eventide.sources.files import declare_csv_directory, read_csv, register_csv_table
from eventide.sources.tables import user_actions

# Schema under which the action log's five CSV fields are read as a product table.
PRODUCT_TABLE_SCHEMA = "user_id BIGINT, pro_id BIGINT, pro_type_id STRING, act_type STRING, timestamp STRING"
# The action log's five fields, all as text.
TEXT_FIELDS_SCHEMA = "id STRING, id2 STRING, id3 STRING, flag STRING, number STRING"
# The action log with its sequence number, fully typed.
ACTION_LOG_SCHEMA = ("seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, "
                     "ts BIGINT")
# The action log's five fields with ids and behavior as text.
ACTION_TEXT_SCHEMA = "user_id STRING, item_id STRING, category_id STRING, behavior STRING, ts BIGINT"


def _view_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def csv_table_with_header(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Declare a named, typed table over a delimited file whose first line is a header."""
    name = name or _view_name("user_behavior")
    return register_csv_table(spark, name, path, PRODUCT_TABLE_SCHEMA, header=True)


CSV_TABLE_WITH_HEADER_SQL = """
SELECT user_id, item_id AS pro_id, CAST(category_id AS VARCHAR) AS pro_type_id,
       NULLIF(behavior, '') AS act_type, CAST(ts AS VARCHAR) AS "timestamp"
FROM user_actions
"""


def csv_group_sum_report(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Sum of user ids per action type, queried in SQL over a CSV table with a header.

    Empty and missing action types are one (null) group.  The result is also
    written as comma-separated text to ``out_path`` (a fresh folder in the
    shared checkpoint folder when none is given).
    """
    name = _view_name("user_behavior")
    register_csv_table(spark, name, path, PRODUCT_TABLE_SCHEMA, header=True)
    result = spark.sql(f"SELECT act_type, CAST(SUM(user_id) AS BIGINT) AS sum2 FROM {name} "
                       "GROUP BY act_type")
    write_delimited(result, out_path or work_path(spark, "group-sum-report"), single_file=True)
    return result


CSV_GROUP_SUM_REPORT_SQL = """
SELECT NULLIF(behavior, '') AS act_type, sum(user_id)::BIGINT AS sum2 FROM user_actions GROUP BY 1
"""


def csv_top_rows_export(spark: SparkSession, path: str, out_path: str | None = None,
                        n: int = 1000) -> DataFrame:
    """The first ``n`` lines ordered as text by all five fields, exported to one CSV file.

    Fields are read as text (an empty field is the empty string); ordering is by
    code point, so '10' sorts before '9'.  The export overwrites ``out_path``.
    """
    name = _view_name("action_text")
    read_csv(spark, path, TEXT_FIELDS_SCHEMA).na.fill("").createOrReplaceTempView(name)
    top = spark.sql(f"SELECT id, id2, id3, flag, number FROM {name} "
                    f"ORDER BY id, id2, id3, flag, number LIMIT {int(n)}")
    write_delimited(top, out_path or work_path(spark, "top-rows"), mode="overwrite", single_file=True)
    return top


CSV_TOP_ROWS_EXPORT_SQL = """
SELECT coalesce(CAST(user_id AS VARCHAR), '') AS id, coalesce(CAST(item_id AS VARCHAR), '') AS id2,
       coalesce(CAST(category_id AS VARCHAR), '') AS id3, coalesce(behavior, '') AS flag,
       coalesce(CAST(ts AS VARCHAR), '') AS number
FROM user_actions ORDER BY id COLLATE "C", id2 COLLATE "C", id3 COLLATE "C", flag COLLATE "C", number COLLATE "C"
LIMIT 1000
"""


def csv_directory_table(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Declare every CSV file in ``folder`` as one typed table and scan it."""
    return declare_csv_directory(spark, name or _view_name("action_log"), folder, ACTION_LOG_SCHEMA)


CSV_DIRECTORY_TABLE_SQL = """
SELECT seq, user_id, item_id, category_id, NULLIF(behavior, '') AS behavior, ts FROM user_actions
"""


def action_log_column_subset_export(spark: SparkSession, path: str,
                                    out_path: str | None = None) -> DataFrame:
    """Read positions 0, 1, 3 and 4 of the headerless action-log CSV and export them.

    Text fields keep an empty field as the empty string; an empty time is null.
    """
    full = read_csv(spark, path, ACTION_TEXT_SCHEMA)
    subset = full.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("user_id", "item_id", "behavior")],
                         "ts")
    write_delimited(subset, out_path or work_path(spark, "action-subset"))
    return subset


ACTION_LOG_COLUMN_SUBSET_EXPORT_SQL = """
SELECT coalesce(CAST(user_id AS VARCHAR), '') AS user_id, coalesce(CAST(item_id AS VARCHAR), '') AS item_id,
       coalesce(behavior, '') AS behavior, ts
FROM user_actions
"""


def insert_into_table(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Append per-behavior row counts into a declared CSV-backed table by position.

    The table (act STRING, actions BIGINT) is declared empty at ``location`` (a
    fresh folder in the shared checkpoint folder when none is given); the query
    selects (behavior, count) and is inserted by column position.
    """
    table = _view_name("behavior_counts")
    declare_csv_table(spark, table, "act STRING, actions BIGINT",
                      location or work_path(spark, "behavior-counts"))
    query = (user_actions(spark, base).groupBy("behavior")
             .agg(F.count(F.lit(1)).alias("n")).select("behavior", "n"))
    insert_by_position(spark, table, query)
    return spark.table(table)


INSERT_INTO_TABLE_SQL = """
SELECT behavior AS act, count(*) AS actions FROM user_actions GROUP BY behavior
"""
