"""Declared schemas of the stored tables and a reader that applies them.

Reading with a declared schema avoids schema inference on every scan and
pins the types the operators rely on (64-bit ids, zone-less timestamps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "plan_files": "plan_id BIGINT, path STRING, discipline_id BIGINT, user_id BIGINT, load_seq BIGINT, "
                  "task_id STRING, submitted_at TIMESTAMP_NTZ",
    "plan_rows": "plan_id BIGINT, row_number INT, label STRING, total_raw STRING, unused_raw STRING, "
                 "lectures_raw STRING, practical_lab_raw STRING, self_work_raw STRING, control_raw STRING",
    "lecturers": "id BIGINT, full_name STRING, email STRING, role STRING",
    "students": "id BIGINT, full_name STRING, email STRING, role STRING",
    "disciplines": "id BIGINT, name STRING, course INT, ects_credits DECIMAL(4,1), lecturer_id BIGINT",
    "semesters": "id BIGINT, number INT, weeks INT, hours_per_week INT",
    "sections": "id BIGINT, name STRING, discipline_id BIGINT, semester_id BIGINT",
    "themes": "id BIGINT, name STRING, section_id BIGINT, total_hours INT",
    "activities": "id BIGINT, name STRING, type_id BIGINT, hours INT, theme_id BIGINT, control_form_id BIGINT",
    "change_log": "id BIGINT, changed_at TIMESTAMP_NTZ, table_name STRING, operation STRING, record_id BIGINT, "
                  "old_data STRING, new_data STRING, changed_fields ARRAY<STRING>, changed_by STRING, "
                  "processed BOOLEAN, processed_at TIMESTAMP_NTZ",
    "etl_errors": "id BIGINT, timestamp TIMESTAMP_NTZ, error_type STRING, severity STRING, row_number INT, "
                  "field_name STRING, message STRING, source_data STRING, etl_session_id STRING, "
                  "file_name STRING, stack_trace STRING, resolved BOOLEAN",
    "job_events": "event_id BIGINT, task_id STRING, input_file STRING, discipline_id BIGINT, user_id BIGINT, "
                  "status STRING, event_at TIMESTAMP_NTZ, records_processed INT, records_created INT, "
                  "records_updated INT, records_skipped INT, result_summary STRING, error_message STRING",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """A pattern that matches only table ``name``, for streams over a stored table.

    A table may be one file or a folder of files. A stream cannot start from the plain
    path of a file, but it reads whatever a pattern matches.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


#: Column that rows of a stored table are bucketed by: activities lie with their themes.
BUCKETED_BY = {"semesters": "id", "sections": "id", "themes": "id", "activities": "theme_id"}


def save_bucketed(tables: dict[str, DataFrame], database: str, buckets: int = 64) -> dict[str, DataFrame]:
    """Save the stored hierarchy as new tables of ``database``, laid out for its joins, and return them.

    Summaries and merges join activities to themes by theme. Both tables are bucketed and sorted
    by it in the same number of buckets, so neither is shuffled for that. ``buckets`` should
    keep a bucket of activities within a task's memory. Existing tables are not replaced.
    """
    saved = {}
    for name, column in BUCKETED_BY.items():
        table = tables[name].repartition(buckets, column)
        table.write.bucketBy(buckets, column).sortBy(column).saveAsTable(f"{database}.{name}")
        saved[name] = table.sparkSession.table(f"{database}.{name}")
    return saved


class Tables:
    """Lazy accessor: ``Tables(spark, folder).plan_rows`` or ``["plan_rows"]`` reads one table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
