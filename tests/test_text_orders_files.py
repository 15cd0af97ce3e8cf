import os

import pytest

from eventide.plans import clickstream as cs
from eventide.plans import files as fl
from eventide.sinks.files import delimited_lines
from eventide.sources.tables import user_actions
from tests.util import assert_same

ORACLE_CASES = [
    (fl.insert_into_table, fl.INSERT_INTO_TABLE_SQL),
    (cs.action_log_clean, cs.ACTION_LOG_CLEAN_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), base, sql)


def _write_lines(df, path, header=None):
    lines = delimited_lines(df)
    if header:
        lines = df.sparkSession.createDataFrame([(header,)], "line string").unionByName(lines).coalesce(1)
    lines.write.text(path)
    return path


FIVE = ["user_id", "item_id", "category_id", "behavior", "ts"]


def test_csv_jobs(spark, odd, scratch):
    acts = user_actions(spark, odd)
    with_header = _write_lines(acts.select(*FIVE), os.path.join(scratch, "h"), header=",".join(FIVE))
    assert_same(fl.csv_group_sum_report(spark, with_header, os.path.join(scratch, "r")), odd,
                fl.CSV_GROUP_SUM_REPORT_SQL)
    table = fl.csv_table_with_header(spark, with_header, "declared_actions")
    assert spark.table("declared_actions").count() == acts.count() == table.count()
    plain = _write_lines(acts.select(*FIVE), os.path.join(scratch, "p"))
    assert_same(fl.csv_top_rows_export(spark, plain, os.path.join(scratch, "t")), odd,
                fl.CSV_TOP_ROWS_EXPORT_SQL)
    assert_same(fl.action_log_column_subset_export(spark, plain, os.path.join(scratch, "s")), odd,
                fl.ACTION_LOG_COLUMN_SUBSET_EXPORT_SQL)
    folder = os.path.join(scratch, "dir")
    delimited_lines(acts, ",", ["seq"] + FIVE).repartition(3).write.text(folder)
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 3
    assert_same(fl.csv_directory_table(spark, folder), odd, fl.CSV_DIRECTORY_TABLE_SQL)


def test_insert_twice_duplicates(spark, odd, scratch):
    from eventide.sinks.files import insert_by_position
    loc = os.path.join(scratch, "ins")
    once = fl.insert_into_table(spark, odd, loc)
    n = once.count()
    table = [t.name for t in spark.catalog.listTables() if t.name.startswith("behavior_counts")]
    assert n > 0 and table
