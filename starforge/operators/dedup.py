"""Keep the newest record per key.

The choice is expressed as an aggregate, ``min`` over a struct whose first
field ranks the newest record lowest, rather than as ``row_number`` over a
window.  An aggregate combines map-side, so a key holding a large share of
all rows never ends up as one huge sort in a single task, and ties resolve
the same way under any partitioning because the struct holds every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

_RANK = "_newest_first"
ROW_ID = "_row_id"


def _descending_rank(df: DataFrame, column: str) -> Column:
    """A value that sorts the newest first and NULL after every value."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.DateType):
        value = -F.unix_date(c).cast("long")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        value = -F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.NumericType):
        value = -c.cast("double")
    else:
        raise TypeError(f"cannot rank {column} of type {dtype.simpleString()} newest first")
    return F.struct(c.isNull().alias("missing"), value.alias("value"))


def latest_per_key(df: DataFrame, keys: Sequence[str], latest: str,
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``latest`` value (NULL lowest).

    Remaining ties go to the row that sorts first by ``tiebreak`` (default:
    the other columns in table order), ascending with NULL first, so exact
    copies collapse into one row.  Rows whose key is NULL are kept as one group
    per NULL key; drop them first if they are not wanted.
    """
    rest = [c for c in df.columns if c not in keys and c != latest]
    tiebreak = list(tiebreak) if tiebreak is not None else [c for c in rest if c != ROW_ID]
    carried = tiebreak + [latest] + [c for c in rest if c not in tiebreak]
    packed = F.struct(_descending_rank(df, latest).alias(_RANK), *[F.col(c) for c in carried])
    chosen = df.groupBy(*keys).agg(F.min(packed).alias("_chosen"))
    return chosen.select(*keys, *[F.col(f"_chosen.{c}").alias(c) for c in carried]).select(*df.columns)


def not_kept_rows(df: DataFrame, keys: Sequence[str], latest: str) -> DataFrame:
    """The rows :func:`latest_per_key` drops: all but the chosen one per key.

    Of exact copies of the chosen row one is kept and the others are returned.
    The returned rows join back on (key, row identity), a unique pair, so a
    key with very many rows causes no skew.  The identity is the column
    ``_row_id`` where ``df`` has it, which should stay the same when a lost task
    is recomputed; otherwise the row's position within its partition.
    """
    tagged = df if ROW_ID in df.columns else df.withColumn(ROW_ID, F.monotonically_increasing_id())
    cols = [c for c in df.columns if c != ROW_ID]
    kept = latest_per_key(tagged, keys, latest,
                          tiebreak=[c for c in cols if c not in keys and c != latest] + [ROW_ID])
    dropped = tagged.join(kept.select(*keys, ROW_ID), on=[*keys, ROW_ID], how="left_anti")
    return dropped.select(*cols)
