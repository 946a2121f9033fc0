"""Conforming raw trip rows to the canonical 19-column schema.

Raw monthly files disagree on types (INT64 against DOUBLE) and on the
spelling of some columns (``Airport_fee``). These operators match columns
ignoring case, rename them and cast with ``try_cast``: a value is truncated
toward zero and NaN or an out-of-range value becomes null instead of
wrapping or failing the job. Everything is one projection, so Catalyst
still prunes unused columns down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import CANONICAL_SCHEMA, RAW_TO_CANONICAL

# Raw column -> type it is cast to when present.
TRIP_CASTS = {
    "passenger_count": T.ByteType(),
    "payment_type": T.ByteType(),
    "RatecodeID": T.ByteType(),
    "VendorID": T.ByteType(),
    "PULocationID": T.ShortType(),
    "DOLocationID": T.ShortType(),
    "congestion_surcharge": T.DoubleType(),
    "airport_fee": T.DoubleType(),
}


def _lookup(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def _convert(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return col
    return col.try_cast(target)


def cast_columns(df: DataFrame, casts: dict[str, T.DataType] | None = None) -> DataFrame:
    """Cast whichever of ``casts`` exist in ``df`` (names matched ignoring
    case); other columns pass unchanged. One ``select``."""
    casts = TRIP_CASTS if casts is None else casts
    wanted = {k.lower(): v for k, v in casts.items()}
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        target = wanted.get(name.lower())
        if target is None:
            cols.append(F.col(name))
        else:
            cols.append(_convert(F.col(name), types[name], target).alias(name))
    return df.select(*cols)


def rename_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename columns by ``renames`` (matched ignoring case); absent ones are skipped."""
    renames = RAW_TO_CANONICAL if renames is None else renames
    wanted = {k.lower(): v for k, v in renames.items()}
    return df.withColumnsRenamed({c: wanted[c.lower()] for c in df.columns if c.lower() in wanted})


def canonical_columns(df: DataFrame, schema: T.StructType = CANONICAL_SCHEMA) -> list[Column]:
    """Expressions that give ``df`` the canonical schema: each field comes
    from the raw or canonical column of that name (any case), cast with
    ``try_cast``; a missing column becomes a typed null."""
    inverse = {v.lower(): k for k, v in RAW_TO_CANONICAL.items()}
    present = _lookup(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        key = field.name.lower()
        source = present.get(key) or present.get(inverse.get(key, key).lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(_convert(F.col(source), types[source], field.dataType).alias(field.name))
    return cols


def to_canonical(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Conform raw or canonical trip rows to the 19 canonical columns, in
    canonical order, followed by the ``keep`` columns unchanged."""
    return df.select(*canonical_columns(df), *[F.col(k) for k in keep])
