"""Reshaping nested records: key clean-up, flattening, record paths and wide answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.functions.names import clean_key, reserved_renamed
from gatehouse.functions.util import quote


def _merge_by_name(df: DataFrame, new_names: dict[str, str]) -> DataFrame:
    """Rename columns; columns that land on one name are merged, first non-null wins."""
    groups: dict[str, list[str]] = {}
    for c in df.columns:
        groups.setdefault(new_names.get(c, c), []).append(c)
    cols = []
    for new, olds in groups.items():
        if len(olds) == 1:
            cols.append(F.col(quote(olds[0])).alias(new))
        else:
            cols.append(F.coalesce(*[F.col(quote(o)) for o in olds]).alias(new))
    return df.select(*cols)


def clean_keys(df: DataFrame, keep=()) -> DataFrame:
    """Vendor keys lose one leading ``_``, or else their double quotes; columns in ``keep`` stay."""
    return _merge_by_name(df, {c: clean_key(c) for c in df.columns if c not in keep})


def rename_reserved(df: DataFrame) -> DataFrame:
    """Reserved-word column names get ``_column`` appended, case kept."""
    return df.select(*[F.col(quote(c)).alias(reserved_renamed(c)) for c in df.columns])


def flatten(df: DataFrame, sep: str = "_", max_level: int | None = None, keep=()) -> DataFrame:
    """Nested struct columns become top-level columns named ``parent<sep>child``; arrays stay.

    ``max_level`` limits how many struct levels are opened.  A flattened name
    that collides with an existing one raises instead of silently shadowing.
    """
    out: list[Column] = []
    seen: set[str] = set()

    def walk(dtype: T.DataType, path: list[str], level: int):
        if isinstance(dtype, T.StructType) and (max_level is None or level < max_level) and path[0] not in keep:
            for f in dtype.fields:
                walk(f.dataType, path + [f.name], level + 1)
            return
        name = sep.join(path)
        if name in seen:
            raise ValueError(f"flattened column name {name!r} occurs twice")
        seen.add(name)
        col = F.col(quote(path[0]))
        for p in path[1:]:
            col = col.getField(p)
        out.append(col.alias(name))

    for f in df.schema.fields:
        walk(f.dataType, [f.name], 0)
    return df.select(*out)


def explode_path(df: DataFrame, column: str, path: list[str], sep: str = "_") -> DataFrame:
    """One row per element at the end of a record path, ancestor fields carried.

    ``column`` is a struct column holding the parsed body; ``path`` names the
    fields level by level (``["mediums", "channels"]``).  An array level is
    exploded, a struct level is entered.  The other fields of each level are
    carried, prefixed with the path walked so far (``day``, then
    ``mediums_medium``).  An empty or missing list gives no row, as a plain
    ``explode`` does.
    """
    node_t = df.schema[column].dataType
    base = [c for c in df.columns if c != column]
    cur = df.select(*[F.col(quote(c)) for c in base], F.col(quote(column)).alias("__node"))
    carried: list[str] = []
    prefix: list[str] = []
    for step in path:
        names = [(f.name, sep.join(prefix + [f.name])) for f in node_t.fields if f.name != step]
        step_t = node_t[step].dataType
        nxt = F.col("__node").getField(step)
        cur = cur.select(*[F.col(quote(c)) for c in base + carried],
                         *[F.col("__node").getField(n).alias(a) for n, a in names],
                         (F.explode(nxt) if isinstance(step_t, T.ArrayType) else nxt).alias("__node"))
        carried += [a for _, a in names]
        prefix.append(step)
        node_t = step_t.elementType if isinstance(step_t, T.ArrayType) else step_t
    leaf = [F.col("__node").getField(f.name).alias(f.name) for f in node_t.fields]
    return cur.select(*[F.col(quote(c)) for c in base + carried], *leaf)


def blank_strings_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Empty strings -> null in the given (default: all top-level string) columns."""
    names = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.nullif(F.col(quote(c)), F.lit("")).alias(c) if c in names else F.col(quote(c))
                       for c in df.columns])
