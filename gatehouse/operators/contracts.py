"""Schema contracts: declared columns, types, nullability, uniqueness and row checks.

A :class:`Contract` is checked over **every** row in one aggregate pass
(plus one partial aggregation for uniqueness), never on a sample.  Failing
rows are also available as a DataFrame, so a job can store them before it
fails.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.functions.clean import blank_to_null as _blank
from gatehouse.functions.names import RESERVED_WORDS, name_problem
from gatehouse.functions.util import quote


class ContractViolation(ValueError):
    """Raised when rows or column names break a contract; ``counts`` maps check -> rows."""

    def __init__(self, message: str, counts: dict | None = None):
        super().__init__(message)
        self.counts = counts or {}


@dataclass(frozen=True)
class Check:
    """A named row rule: ``condition`` is SQL that is true (or null) for a good row."""

    name: str
    condition: str


@dataclass(frozen=True)
class Field:
    name: str
    dtype: str
    nullable: bool = True
    unique: bool = False


@dataclass(frozen=True)
class Contract:
    """Ordered columns with types, plus row checks that reference them by name."""

    fields: tuple[Field, ...]
    checks: tuple[Check, ...] = field(default_factory=tuple)

    @classmethod
    def of(cls, ddl: str, not_null=(), unique=(), checks=()) -> "Contract":
        """Build from DDL text such as ``"a bigint, b string"`` (no session needed)."""
        fields = tuple(Field(name, dtype, name not in not_null, name in unique) for name, dtype in split_ddl(ddl))
        return cls(fields, tuple(checks))

    @classmethod
    def from_schema(cls, schema: T.StructType, not_null=(), unique=(), checks=()) -> "Contract":
        fields = tuple(Field(f.name, f.dataType.simpleString(), f.name not in not_null, f.name in unique)
                       for f in schema.fields)
        return cls(fields, tuple(checks))

    def with_column(self, name: str, dtype: str, nullable: bool = True) -> "Contract":
        """The same contract with one more column at the end."""
        return Contract(self.fields + (Field(name, dtype, nullable),), self.checks)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"{quote(f.name)} {f.dtype}" for f in self.fields))

    def string_columns(self) -> list[str]:
        return [f.name for f in self.fields if f.dtype == "string"]

    # ------------------------------------------------------------------ shaping
    def conform(self, df: DataFrame, fill_missing: bool = True) -> DataFrame:
        """Contract order, unlisted columns dropped; missing ones null-filled (files) or skipped (tables)."""
        have = set(df.columns)
        cols = []
        for f in self.fields:
            if f.name in have:
                cols.append(F.col(quote(f.name)))
            elif fill_missing:
                cols.append(F.lit(None).cast(f.dtype).alias(f.name))
        return df.select(*cols)

    def coerce(self, df: DataFrame) -> DataFrame:
        """Conform, then cast every column to its declared type (unparseable values -> null)."""
        have = set(df.columns)
        out = []
        for f in self.fields:
            src = F.col(quote(f.name)) if f.name in have else F.lit(None)
            out.append(src.try_cast(f.dtype).alias(f.name) if f.name in have else src.cast(f.dtype).alias(f.name))
        return df.select(*out)

    # --------------------------------------------------------------- validation
    def lost_values(self, df: DataFrame) -> dict[str, int]:
        """Values that do not fit their declared type, counted by ``<column>_type``."""
        kinds = dict(df.dtypes)
        lossy = [f for f in self.fields if f.name in kinds and kinds[f.name] != f.dtype and f.dtype != "string"]
        if not lossy:
            return {}
        lost = [F.count_if(F.col(quote(f.name)).isNotNull() & F.col(quote(f.name)).try_cast(f.dtype).isNull())
                .alias(f"{f.name}_type") for f in lossy]
        return df.agg(*lost).first().asDict()

    def _row_failures(self) -> list[tuple[str, Column, Column]]:
        """(check name, failing condition, offending value) for per-row checks."""
        out = []
        for f in self.fields:
            if not f.nullable:
                out.append((f"{f.name}_not_null", F.col(quote(f.name)).isNull(), F.lit(None).cast("string")))
        for chk in self.checks:
            out.append((chk.name, F.coalesce(~F.expr(chk.condition), F.lit(False)), F.lit(None).cast("string")))
        return out

    def violations(self, df: DataFrame, key: str, value_of: dict | None = None) -> DataFrame:
        """One row per failed check and row: ``(key, check, value)``; value is the offending text.

        ``value_of`` maps a check name to the column whose text is reported.
        Uniqueness gives one row per row holding a repeated key.  Key counts
        are pre-aggregated map-side, so a hot key costs one partial count.
        """
        value_of = value_of or {}
        missing_type = [f.name for f in self.fields if f.name not in df.columns]
        if missing_type:
            raise ContractViolation(f"missing columns {missing_type}")
        per_row = []
        for f in self.fields:
            if not f.nullable:
                per_row.append((f"{f.name}_not_null", F.col(quote(f.name)).isNull(), f.name))
        for chk in self.checks:
            per_row.append((chk.name, F.coalesce(~F.expr(chk.condition), F.lit(False)), value_of.get(chk.name)))
        failures = F.filter(
            F.array(*[
                F.when(cond, F.struct(F.lit(name).alias("check"),
                                      (F.col(quote(col)).cast("string") if col else F.lit(None).cast("string"))
                                      .alias("value")))
                for name, cond, col in per_row
            ]),
            lambda x: x.isNotNull(),
        ) if per_row else F.array()
        rows = (df.select(F.col(quote(key)).alias(key), F.inline(failures))
                if per_row else df.limit(0).select(F.col(quote(key)), F.lit("").alias("check"),
                                                    F.lit("").alias("value")))
        out = rows
        for f in self.fields:
            if f.unique:
                repeated = (df.where(F.col(quote(f.name)).isNotNull())
                            .groupBy(F.col(quote(f.name)).alias("__k")).count().where("count > 1").select("__k"))
                dup_rows = (df.join(repeated, F.col(quote(f.name)) == F.col("__k"), "left_semi")
                            .select(F.col(quote(key)).alias(key), F.lit(f"{f.name}_unique").alias("check"),
                                    F.col(quote(f.name)).cast("string").alias("value")))
                out = out.unionByName(dup_rows)
        return out

    def failure_counts(self, df: DataFrame) -> dict[str, int]:
        """Rows failing each check, computed in one aggregate over all rows."""
        aggs = [F.count_if(cond).alias(name) for name, cond, _ in self._row_failures()]
        for f in self.fields:
            if f.unique:
                aggs.append((F.count(F.col(quote(f.name))) - F.count_distinct(F.col(quote(f.name))))
                            .alias(f"{f.name}_unique"))
        if not aggs:
            return {}
        return {k: int(v) for k, v in df.agg(*aggs).first().asDict().items()}

    def check_and_store(self, df: DataFrame, key: str, store, value_of: dict | None = None) -> DataFrame:
        """Store every violation with ``store(violations_df)`` (which writes and returns it read back), then
        raise :class:`ContractViolation` when there is any; returns the stored (empty) table otherwise.

        ``check`` is a reserved word in the warehouse, so a store may rename it
        (``check_column``); the check is read back from the second column.
        """
        stored = store(self.violations(df, key, value_of))
        check = F.col(quote(stored.columns[1]))
        counts = {r["c"]: r["n"] for r in stored.groupBy(check.alias("c")).agg(F.count(F.lit(1)).alias("n")).collect()}
        if counts:
            raise ContractViolation(f"contract violated: {counts}", counts)
        return stored

    def enforce(self, df: DataFrame) -> DataFrame:
        """Coerce and validate; raise :class:`ContractViolation` when any row breaks a rule."""
        check_column_names(df.columns)
        typed = self.coerce(df)
        counts = {k: v for k, v in (self.lost_values(df) | self.failure_counts(typed)).items() if v}
        if counts:
            raise ContractViolation(f"contract violated: {counts}", counts)
        return typed


def split_ddl(ddl: str) -> list[tuple[str, str]]:
    """``"a bigint, b array<struct<x: int, y: int>>"`` -> [(name, type text), ...]."""
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    out = []
    for part in (p.strip() for p in parts if p.strip()):
        if part.startswith("`"):
            end = part.index("`", 1)
            name, dtype = part[1:end], part[end + 1:].strip()
        else:
            name, dtype = part.split(None, 1)
        out.append((name, dtype.strip()))
    return out


# ---------------------------------------------------------------------- names
def rejected_names(columns, reserved=RESERVED_WORDS) -> list[tuple[str, str]]:
    """(name, reason) for every column name the warehouse would refuse."""
    out = []
    for c in columns:
        why = name_problem(c, reserved)
        if why:
            out.append((c, why))
    return out


def check_column_names(columns, reserved=RESERVED_WORDS) -> None:
    bad = rejected_names(columns, reserved)
    if bad:
        raise ContractViolation(f"column names rejected: {bad}")


def rejected_names_frame(spark, tables: dict[str, list[str]], reserved=RESERVED_WORDS) -> DataFrame:
    """``(table_name, column_name, reason)`` for the rejected names of each table's columns."""
    rows = [(t, c, why) for t, cols in tables.items() for c, why in rejected_names(cols, reserved)]
    return spark.createDataFrame(rows, "table_name string, column_name string, reason string")


# ------------------------------------------------------------ column shaping
def cast_strings(df: DataFrame, columns) -> DataFrame:
    """Cast the listed columns to text; nulls stay null (never the text ``None``)."""
    wanted = set(columns)
    return df.select(*[F.col(quote(c)).cast("string").alias(c) if c in wanted else F.col(quote(c))
                       for c in df.columns])


def blank_to_null(df: DataFrame, whitespace: bool = False) -> DataFrame:
    """Empty strings -> null in every top-level string column (lists untouched)."""
    return df.select(*[
        _blank(F.col(quote(f.name)), whitespace).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(quote(f.name))
        for f in df.schema.fields
    ])


# ------------------------------------------------------------- stored types
def stored_type(dtype: T.DataType) -> str:
    """Warehouse column type for a Spark type (``VARCHAR(256)`` when there is no mapping)."""
    if isinstance(dtype, T.LongType):
        return "INT8"
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return "INT"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "FLOAT8"
    if isinstance(dtype, T.TimestampNTZType):
        return "TIMESTAMP"
    if isinstance(dtype, T.TimestampType):
        return "TIMESTAMPTZ"
    if isinstance(dtype, T.BooleanType):
        return "BOOL"
    return "VARCHAR(256)"


def storage_types(schema: T.StructType, long_text=(), overrides: dict | None = None) -> list[tuple[str, str]]:
    """(column, stored type): overrides win, then long text as ``VARCHAR(MAX)``, then the type map."""
    overrides = overrides or {}
    out = []
    for f in schema.fields:
        if f.name in overrides:
            out.append((f.name, overrides[f.name]))
        elif f.name in long_text and isinstance(f.dataType, T.StringType):
            out.append((f.name, "VARCHAR(MAX)"))
        else:
            out.append((f.name, stored_type(f.dataType)))
    return out


VARCHAR_BYTES = 256


def check_string_sizes(df: DataFrame, key: str, long_text=(), limit: int = VARCHAR_BYTES) -> DataFrame:
    """Fail a load before writing when any string value exceeds its stored size; returns ``df`` otherwise."""
    n = oversize_strings(df, key, long_text, limit).count()
    if n:
        raise ContractViolation(f"{n} string values longer than {limit} bytes", {"oversize": n})
    return df


def oversize_strings(df: DataFrame, key: str, long_text=(), limit: int = VARCHAR_BYTES) -> DataFrame:
    """``(key, column_name, octets)`` for every string value longer than ``limit`` UTF-8 bytes."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in long_text]
    hits = F.filter(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.octet_length(F.col(quote(c))).alias("octets"))
                  for c in cols]),
        lambda x: x["octets"] > limit,
    )
    return df.select(F.col(quote(key)).alias(key), F.inline(hits))
