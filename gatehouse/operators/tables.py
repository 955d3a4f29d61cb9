"""Stored tables: replace, append, upsert, delete, first fill, copy and layout.

Tables live in a Spark catalog database (Parquet, zstd).  A change is never
made in place: the new contents are written to a fresh table first and then
swapped in under the target name, so a failed job leaves the old table
untouched.  The swap is a drop plus a rename and assumes one writer per
table.  Every operation appends one record to the database's operation log.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.audit import AuditLog, AuditRecord
from gatehouse.operators.contracts import ContractViolation, check_column_names
from gatehouse.functions.util import quote


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: the session's checkpoint directory."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder.rstrip("/")


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back, cutting its lineage.

    Unlike a reliable ``checkpoint()``, the input is computed only once; the
    files survive executor loss because they live on the shared filesystem.
    """
    path = f"{shared_folder(df.sparkSession)}/lineage/{name}-{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class Layout:
    """How a table's files are laid out.

    ``style`` is ``auto``, ``even`` (balanced files) or ``all`` (one small
    copy meant to be broadcast on read).  A distribution ``key`` wins over the
    style: rows of one key are stored together (bucketed) and, with
    ``sort_key``, sorted within each file.
    """

    style: str = "auto"
    key: str | None = None
    sort_key: str | None = None
    buckets: int = 64
    files: int | None = None

    def __post_init__(self):
        if self.key is None and self.style not in ("auto", "even", "all"):
            raise ValueError(f"unknown distribution style {self.style!r}")
        if self.key is not None and self.style not in ("auto", "key", "even", "all"):
            raise ValueError(f"unknown distribution style {self.style!r}")


class Warehouse:
    """A catalog database holding the stored tables and their operation log."""

    LOG_TABLE = "operation_log"

    def __init__(self, spark: SparkSession, database: str, schema: str = "custom",
                 clock=lambda: datetime.now(timezone.utc)):
        self.spark = spark
        self.database = database
        self.schema = schema
        self.clock = clock
        self.log = AuditLog(self)
        self._made: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, schema: str = "custom", database: str | None = None,
             root: str | None = None, clock=None) -> "Warehouse":
        """Open (creating if needed) a database under ``root`` (default: the shared folder).

        Without a ``database`` name a fresh one is made for this run, so jobs
        of one session never see each other's tables.
        """
        db = database or f"{schema}_{uuid.uuid4().hex[:12]}"
        location = f"{root or shared_folder(spark) + '/warehouse'}/{db}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)} LOCATION '{location}'")
        wh = cls(spark, db, schema)
        if clock is not None:
            wh.clock = clock
        return wh

    # ----------------------------------------------------------------- access
    def name(self, table: str) -> str:
        return f"{quote(self.database)}.{quote(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        raise KeyError(table)

    def attach(self, table: str, path: str, fmt: str = "parquet") -> DataFrame:
        """Register files that already exist as an external table (never changed in place)."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} USING {fmt} LOCATION '{path}'")
        return self.table(table)

    def file_stats(self, path: str) -> tuple[int, float]:
        """Data files under ``path`` and their size in MiB, rounded half-even to 2 places."""
        st = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.bround(F.coalesce(F.sum("length"), F.lit(0)) / F.lit(1048576.0), 2).alias("mb"))
              .first())
        return int(st["n"]), float(st["mb"])

    # ------------------------------------------------------------ operations
    def _run(self, operation: str, table: str, action, sql: str | None = None,
             staged_folder: str | None = None, log=None) -> AuditRecord:
        """Run ``action() -> (rows, folder)``, log the outcome, and re-raise a failure after logging."""
        log = log or self.log.append
        started = time.monotonic()
        run_time = self.clock()
        try:
            rows, folder = action()
            files, mb = self.file_stats(folder) if folder else (None, None)
            rec = AuditRecord.success(operation, self.schema, table, sql, time.monotonic() - started, rows,
                                      staged_folder or folder, files, mb, run_time)
            log(rec)
            return rec
        except Exception as exc:
            rec = AuditRecord.failure(operation, self.schema, table, sql, time.monotonic() - started,
                                      staged_folder, str(exc), run_time)
            log(rec)
            raise

    @contextmanager
    def logged_failure(self, operation: str, table: str):
        """Log a failure of the steps before a write, such as a broken contract, and raise it again."""
        started, run_time = time.monotonic(), self.clock()
        try:
            yield
        except Exception as exc:
            self.log.append(AuditRecord.failure(operation, self.schema, table, None, time.monotonic() - started,
                                                None, str(exc), run_time))
            raise

    def _write_new(self, df: DataFrame, table: str, layout: Layout | None) -> tuple[int, str]:
        """Write ``df`` as a fresh managed table; returns (rows written, table name)."""
        check_column_names(df.columns)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        lay = layout or Layout()
        writer_df = counted
        if lay.key is None and lay.style == "even":
            writer_df = counted.repartition(lay.files) if lay.files else counted.repartition()
        elif lay.key is None and lay.style == "all":
            writer_df = counted.coalesce(1)
        w = writer_df.write.format("parquet").option("compression", "zstd")
        if lay.key is not None:
            w = w.bucketBy(lay.buckets, lay.key)
            if lay.sort_key:
                w = w.sortBy(lay.sort_key)
        elif lay.sort_key:
            writer_df = writer_df.sortWithinPartitions(lay.sort_key)
            w = writer_df.write.format("parquet").option("compression", "zstd")
        w.mode("error").saveAsTable(self.name(table))
        return int(obs.get.get("rows", 0)), table

    def _swap(self, new_table: str, table: str) -> None:
        """Put ``new_table`` under the name ``table``.

        The old table is dropped only when this warehouse object wrote it in
        this run, or when it is external (dropping leaves its files alone).  A
        managed table from an earlier run is renamed to
        ``<table>__replaced_<id>`` and kept, so no data the job did not make is
        deleted.
        """
        if self.exists(table):
            kind = self.spark.catalog.getTable(f"{self.database}.{table}").tableType
            if table in self._made or kind == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {self.name(table)}")
            else:
                kept = f"{table}__replaced_{uuid.uuid4().hex[:8]}"
                self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(kept)}")
        self.spark.sql(f"ALTER TABLE {self.name(new_table)} RENAME TO {self.name(table)}")
        self._made.add(table)

    def replace(self, table: str, df: DataFrame, operation: str = "write", sql: str | None = None,
                layout: Layout | None = None, audit: bool = True, log=None) -> AuditRecord | None:
        """Write ``df`` to a new table, then swap it in under ``table``; audit the write.

        ``audit=False`` is for bookkeeping tables of a job (its own positions),
        whose writes are part of an operation that is logged itself.  ``log``
        takes the audit record in place of the operation log.
        """
        def action():
            tmp = f"{table}__next_{uuid.uuid4().hex[:8]}"
            rows, _ = self._write_new(df, tmp, layout)
            self._swap(tmp, table)
            return rows, self.location(table)
        if not audit:
            action()
            return None
        return self._run(operation, table, action, sql, log=log)

    def replace_all(self, frames: dict[str, DataFrame]) -> list[AuditRecord]:
        """Replace several tables, one after another, and log them together; the first failure stops the rest."""
        records: list[AuditRecord] = []
        try:
            for table, df in frames.items():
                self.replace(table, df, log=records.append)
        finally:
            if records:
                self.log.append(*records)
        return records

    def append(self, table: str, df: DataFrame, sql: str | None = None) -> AuditRecord:
        """Add rows to an existing table, binding columns by name; no de-duplication."""
        def action():
            target = self.table(table)
            check_column_names(df.columns)
            missing = [c for c in target.columns if c not in df.columns]
            if missing:
                raise ContractViolation(f"append is missing columns {missing}")
            obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
            aligned = df.select(*[F.col(quote(c)).cast(f.dataType).alias(c)
                                  for c, f in zip(target.columns, target.schema.fields)])
            aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(self.name(table))
            return int(obs.get.get("rows", 0)), None
        return self._run("append", table, action, sql)

    def copy_into(self, table: str, folder: str, fmt: str = "parquet", options: dict | None = None
                  ) -> AuditRecord:
        """Append a staged folder to ``table`` binding columns **by position** (names are ignored).

        ``fmt`` is ``parquet`` or ``csv``; CSV ``options`` carry the delimiter,
        quote character and date and time formats.
        """
        def action():
            target = self.table(table)
            staged = self.spark.read.format(fmt).options(**(options or {})).load(folder)
            if len(staged.columns) != len(target.columns):
                raise ContractViolation(
                    f"staged folder has {len(staged.columns)} columns, table has {len(target.columns)}")
            obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
            bound = staged.select(*[F.col(quote(s)).cast(f.dataType).alias(f.name)
                                    for s, f in zip(staged.columns, target.schema.fields)])
            bound.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(self.name(table))
            return int(obs.get.get("rows", 0)), folder
        rec = self._run("copy", table, action, staged_folder=folder)
        return rec

    def delete_where(self, table: str, predicate: str) -> AuditRecord:
        """Remove rows where ``predicate`` is true (null keeps the row), as a rewrite and swap."""
        keep = self.table(table).where(~F.coalesce(F.expr(predicate), F.lit(False)))
        return self.replace(table, keep, operation="delete", sql=f"DELETE FROM {table} WHERE {predicate}")

    def first_fill(self, table: str, query: DataFrame, base_table: str | None,
                   layout: Layout | None = None) -> AuditRecord:
        """Recreate ``table`` with ``base_table``'s columns and types, filled from ``query`` by position."""
        if not base_table:
            raise ValueError("first fill needs a base table")
        base = self.table(base_table).schema
        if len(query.columns) != len(base.fields):
            raise ContractViolation(f"query has {len(query.columns)} columns, base table {len(base.fields)}")
        bound = query.select(*[F.col(quote(q)).cast(f.dataType).alias(f.name)
                               for q, f in zip(query.columns, base.fields)])
        return self.replace(table, bound, operation="create-table-as", layout=layout)

    def _sql(self, sql: str, args: dict | None = None) -> DataFrame:
        """Caller SQL with this warehouse's tables in reach; the session stays in its own database."""
        before = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(sql, args) if args else self.spark.sql(sql)
        finally:
            self.spark.catalog.setCurrentDatabase(before)

    def query(self, sql: str, contract=None, args: dict | None = None) -> DataFrame:
        """Run caller SQL over the stored tables, apply a contract, and log the run."""
        holder: dict = {}

        def action():
            df = self._sql(sql, args)
            if contract is not None:
                df = contract.enforce(df)
            obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
            holder["df"] = materialize(df.observe(obs, F.count(F.lit(1)).alias("rows")), "query")
            return int(obs.get.get("rows", 0)), None
        self._run("query", "", action, sql)
        return holder["df"]

    def unload(self, sql: str, folder: str, args: dict | None = None) -> DataFrame:
        """Write a query result to a Parquet folder and return the rows read back from it."""
        def action():
            df = self._sql(sql, args)
            obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("error").option(
                "compression", "zstd").parquet(folder)
            return int(obs.get.get("rows", 0)), folder
        self._run("query-unload", "", action, sql)
        return self.spark.read.parquet(folder)

    def execute(self, sql: str, operation: str) -> AuditRecord:
        """Run a DDL statement (create, create-as, drop), logged."""
        def action():
            self._sql(sql)
            return None, None
        return self._run(operation, "", action, sql)


# ---------------------------------------------------------------- key joins
def upsert(target: DataFrame, staged: DataFrame, keys, drop_where=None) -> DataFrame:
    """Target rows whose key is staged are removed, then staged rows are added.

    All staged rows are added, duplicates included, bound by name; a null key
    matches nothing.  With ``drop_where`` (a Column), staged rows for which it
    is true are *not* added after the delete, so they act as tombstones (a
    null predicate keeps the row).  The delete is a left-anti join on the
    distinct staged keys; AQE broadcasts that key set when it is small.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    staged_keys = staged.select(*keys).where(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False)) \
        if len(keys) > 1 else staged.select(*keys).where(F.col(keys[0]).isNotNull())
    kept = target.join(staged_keys.distinct(), on=keys, how="left_anti")
    added = staged if drop_where is None else staged.where(~F.coalesce(drop_where, F.lit(False)))
    return kept.unionByName(added.select(*target.columns))


def merge_fields(target: DataFrame, staged: DataFrame, key: str, update, insert=()) -> DataFrame:
    """Merge staged records into ``target`` field by field.

    A target row whose key is staged takes the ``update`` columns, nulls
    included, and keeps its others.  A staged key that the target lacks
    becomes a new row with the ``update`` and ``insert`` columns and nulls
    elsewhere.  A null key matches nothing.  ``staged`` must hold each key once.
    """
    new, old = F.col("__new"), F.col("__old")
    joined = (target.select(F.struct("*").alias("__old"))
              .join(staged.select(F.struct("*").alias("__new")), old[key] == new[key], "full_outer"))
    known, sent = old.isNotNull(), new.isNotNull()

    def value(c: str) -> Column:
        if c == key or c in insert:
            return F.when(known, old[c]).otherwise(new[c])
        return F.when(sent, new[c]).otherwise(old[c]) if c in update else old[c]

    return joined.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])


def pending_keys(candidates: DataFrame, loaded: DataFrame, key: str, skip=(), loaded_key: str | None = None
                 ) -> DataFrame:
    """Distinct non-null ``key`` values of ``candidates`` absent from ``loaded`` and not in ``skip``."""
    lk = loaded_key or key
    c = candidates.select(key).where(F.col(key).isNotNull())
    if skip:
        c = c.where(~F.col(key).isin(list(skip)))
    return (c.distinct().join(loaded.select(F.col(lk).alias(key)).where(F.col(key).isNotNull()).distinct(),
                              on=key, how="left_anti"))
