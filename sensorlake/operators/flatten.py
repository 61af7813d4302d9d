"""Flat message tables and table-ordered column lists.

``flat_message_columns`` turns the decoded message structs into the flat
layout a per-topic dump uses: ``Time``, the header leaves as dotted paths,
then the message's own fields by their recorded names (a nested struct field
becomes ``outer.inner``; arrays stay one column).  Every message kind is a
separate struct of the envelope row, so one projection flattens all topics at
once: a field name shared by two kinds (``GPSSecs`` of GGA and GST) is one
column, filled from whichever struct the message carries.

``align_columns`` checks a frame against a table's column list on the schema
alone (no data is read) and orders its columns as the table does.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def leaf_paths(dtype: StructType, prefix: str = "") -> list[str]:
    """Dotted paths of every non-struct leaf of ``dtype``, in schema order."""
    out = []
    for f in dtype.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, StructType):
            out.extend(leaf_paths(f.dataType, f"{path}."))
        else:
            out.append(path)
    return out


def _ref(struct: str, path: str) -> Column:
    """Column of ``struct.path`` where ``path`` is dotted (each part quoted, so names may hold spaces)."""
    return F.col(".".join(f"`{p}`" for p in [struct, *path.split(".")]))


def record_time_text(record_time_ns: str = "record_time_ns") -> Column:
    """Record time in seconds as an exact ``decimal(19,9)`` (the dumps' ``Time`` column).

    Multiplying by ``1E-9`` keeps all nine decimals; a decimal division would
    round the quotient to six.
    """
    return (F.col(record_time_ns).cast("decimal(20,0)") * F.lit(Decimal("0.000000001"))).cast("decimal(19,9)")


def flat_message_columns(df: DataFrame, structs: list[str], header: str | None = "header") -> list[Column]:
    """``Time``, header leaves and the message fields of ``structs`` as flat columns.

    A field present in several structs takes its type from the first one and
    its value from the struct that is set on the row.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    cols = [record_time_text().alias("Time")]
    if header is not None:
        cols += [_ref(header, p).alias(f"{header}.{p}") for p in leaf_paths(schema[header])]
    sources: dict[str, list[str]] = {}
    for s in structs:
        for p in leaf_paths(schema[s]):
            sources.setdefault(p, []).append(s)
    for path, owners in sources.items():
        first = _ref(owners[0], path)
        if len(owners) == 1:
            cols.append(first.alias(path))
            continue
        dtype = df.select(first).schema.fields[0].dataType
        cols.append(F.coalesce(*[_ref(s, path).cast(dtype) for s in owners]).alias(path))
    return cols


def align_columns(df: DataFrame, columns: list[str], passthrough: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with exactly ``columns`` in that order, after ``passthrough`` columns.

    Raises ``ValueError`` when the frame lacks a table column or carries a
    column the table does not have (other than ``passthrough``): a frame
    that does not match its table is refused before anything is written.
    """
    have = [c for c in df.columns if c not in passthrough]
    missing = [c for c in columns if c not in have]
    extra = [c for c in have if c not in columns]
    if missing or extra or len(have) != len(columns):
        raise ValueError(f"frame does not match the table: missing {missing}, unexpected {extra}")
    return df.select(*[c for c in passthrough if c in df.columns], *columns)
