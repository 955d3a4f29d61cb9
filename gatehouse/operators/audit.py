"""The operation log: one record per table operation, on success or failure."""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass
from datetime import datetime

AUDIT_SCHEMA = (
    "log_id string, operation string, table_schema string, table_name string, sql_query string, "
    "status string, is_successful boolean, error string, execution_time_seconds double, num_rows bigint, "
    "s3_folder string, s3_num_files bigint, s3_total_file_size_mb double, processed_date timestamp"
)

# Operations written to the log.
OPERATIONS = ("write", "append", "query", "query-unload", "copy", "delete", "create-table", "create-table-as", "drop")


@dataclass(frozen=True)
class AuditRecord:
    log_id: str
    operation: str
    table_schema: str
    table_name: str
    sql_query: str | None
    status: str
    is_successful: bool
    error: str | None
    execution_time_seconds: float
    num_rows: int | None
    s3_folder: str | None
    s3_num_files: int | None
    s3_total_file_size_mb: float | None
    processed_date: datetime

    @classmethod
    def success(cls, operation, schema, table, sql, seconds, rows, folder, files, mb, run_time) -> "AuditRecord":
        return cls(uuid.uuid4().hex, operation, schema, table, sql, "success", True, None, max(0.0, seconds),
                   rows, folder, files, mb, run_time)

    @classmethod
    def failure(cls, operation, schema, table, sql, seconds, folder, error, run_time) -> "AuditRecord":
        return cls(uuid.uuid4().hex, operation, schema, table, sql, "failure", False, error, max(0.0, seconds),
                   None, folder, None, None, run_time)


class AuditLog:
    """Append-only log table inside a warehouse database."""

    def __init__(self, warehouse):
        self.wh = warehouse

    def append(self, *records: AuditRecord) -> None:
        spark = self.wh.spark
        df = spark.createDataFrame([astuple(r) for r in records], AUDIT_SCHEMA)
        df.coalesce(1).write.mode("append").format("parquet").saveAsTable(self.wh.name(self.wh.LOG_TABLE))

    def frame(self):
        return self.wh.table(self.wh.LOG_TABLE)
