"""Check that results are unaffected by retries after mid-task failures, such as executor loss."""

from pyspark import TaskContext
from shelfsignal.queries.features_sql import FEATURE_TABLE
from shelfsignal.sources.landing import land_files
from shelfsignal.sources.tables import read_table


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after yielding all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_leave_no_duplicate_or_partial_files(spark, tables, tmp_path):
    land_files(
        fail_first_attempt(read_table(spark, tables.path, "csv_files")), str(tmp_path)
    )
    expected = {
        f"{file.file_id}.csv": file.csv_text.encode()
        for file in tables.read("csv_files").itertuples()
    }
    assert {file.name: file.read_bytes() for file in tmp_path.glob("*.csv")} == expected
