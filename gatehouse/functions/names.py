"""Column-name rules of the warehouse that tables are loaded into."""

from __future__ import annotations

import re

# The warehouse's reserved words (159 entries, as the warehouse documents them).
RESERVED_WORDS = (
    "AES128", "AES256", "ALL", "ALLOWOVERWRITE", "ANALYSE", "ANALYZE", "AND", "ANY", "ARRAY", "AS", "ASC",
    "AUTHORIZATION", "AZ64", "BACKUP", "BETWEEN", "BINARY", "BLANKSASNULL", "BOTH", "BYTEDICT", "BZIP2", "CASE",
    "CAST", "CHECK", "COLLATE", "COLUMN", "CONNECT", "CONSTRAINT", "CREATE", "CREDENTIALS", "CROSS", "CURRENT_DATE",
    "CURRENT_TIME", "CURRENT_TIMESTAMP", "CURRENT_USER", "CURRENT_USER_ID", "DEFAULT", "DEFERRABLE", "DEFLATE",
    "DEFRAG", "DELTA", "DELTA32K", "DESC", "DISABLE", "DISTINCT", "DO", "ELSE", "EMPTYASNULL", "ENABLE", "ENCODE",
    "ENCRYPT", "ENCRYPTION", "END", "EXCEPT", "EXPLICIT", "FALSE", "FOR", "FOREIGN", "FREEZE", "FROM", "FULL",
    "GLOBALDICT256", "GLOBALDICT64K", "GRANT", "GROUP", "GZIP", "HAVING", "IDENTITY", "IGNORE", "ILIKE", "IN",
    "INITIALLY", "INNER", "INTERSECT", "INTERVAL", "INTO", "IS", "ISNULL", "JOIN", "LANGUAGE", "LEADING", "LEFT",
    "LIKE", "LIMIT", "LOCALTIME", "LOCALTIMESTAMP", "LUN", "LUNS", "LZO", "LZOP", "MINUS", "MOSTLY16", "MOSTLY32",
    "MOSTLY8", "NATURAL", "NEW", "NOT", "NOTNULL", "NULL", "NULLS", "OFF", "OFFLINE", "OFFSET", "OID", "OLD", "ON",
    "ONLY", "OPEN", "OR", "ORDER", "OUTER", "OVERLAPS", "PARALLEL", "PARTITION", "PERCENT", "PERMISSIONS", "PIVOT",
    "PLACING", "PRIMARY", "RAW", "READRATIO", "RECOVER", "REFERENCES", "REJECTLOG", "RESORT", "RESPECT", "RESTORE",
    "RIGHT", "SELECT", "SESSION_USER", "SIMILAR", "SNAPSHOT", "SOME", "SYSDATE", "SYSTEM", "START", "TABLE", "TAG",
    "TDES", "TEXT255", "TEXT32K", "THEN", "TIMESTAMP", "TO", "TOP", "TRAILING", "TRUE", "TRUNCATECOLUMNS", "UNION",
    "UNIQUE", "UNNEST", "UNPIVOT", "USER", "USING", "VERBOSE", "WALLET", "WHEN", "WHERE", "WITH", "WITHOUT",
)

_WHITESPACE = re.compile(r"\s")


def name_problem(name: str, reserved=RESERVED_WORDS) -> str | None:
    """Why ``name`` cannot be a stored column name, or None when it can.

    White space anywhere wins over a reserved-word match; reserved words
    are compared ignoring case.
    """
    if _WHITESPACE.search(name):
        return "whitespace"
    if name.upper() in {w.upper() for w in reserved}:
        return "reserved"
    return None


def clean_key(name: str) -> str:
    """Vendor key clean-up: drop one leading underscore, or else all double quotes."""
    if name.startswith("_"):
        return name[1:]
    return name.replace('"', "")


def reserved_renamed(name: str, reserved=RESERVED_WORDS) -> str:
    """``name`` with ``_column`` appended when it is a reserved word (case kept)."""
    if name.upper() in {w.upper() for w in reserved}:
        return f"{name}_column"
    return name
