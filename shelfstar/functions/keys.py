"""Surrogate keys, the text forms they hash, and short forms of ids and rows for shuffles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values' text joined with no separator.

    NULL parts are skipped, as ``concat_ws`` does; ``concat`` would make the
    whole key NULL.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.md5(F.concat_ws("", *[p.cast("string") for p in parts]))


def timestamp_text(c: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` with a fraction only when non-zero.

    Spark's own cast to string drops trailing zeros of the fraction, which is
    the text form the line key hashes.
    """
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def packed(c: str | Column) -> Column:
    """An id as bytes, for shuffles: 32 lower-case hex digits take 16 bytes.

    Other text keeps its bytes, with one more from 16 bytes on, so equal bytes always
    mean equal ids. :func:`unpacked` gives the id back.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("binary")
    return (F.when(c.rlike(r"^[0-9a-f]{32}\z"), F.unhex(c))
            .when(F.octet_length(text) < 16, text)
            .otherwise(F.concat(text, F.lit(bytearray(1)))))


def unpacked(c: str | Column) -> Column:
    """The id that :func:`packed` turned into bytes."""
    c = F.col(c) if isinstance(c, str) else c
    size = F.octet_length(c)
    return (F.when(size == 16, F.lower(F.hex(c)))
            .when(size < 16, c.cast("string"))
            .otherwise(c.substr(F.lit(1), size - 1).cast("string")))


def with_ids(form, df: DataFrame, *ids: str) -> DataFrame:
    """``df`` with these id columns :func:`packed` or :func:`unpacked`."""
    return df.withColumns({c: form(c) for c in ids if c in df.columns})


def row_digest(columns: Iterable[str]) -> list[Column]:
    """Two 64-bit hashes that stand for a row's values where whole rows are compared.

    Hashes pass over nulls, so each value goes in together with whether it is null.
    """
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*values).alias("_digest1"), F.xxhash64(F.lit(1), *values).alias("_digest2")]
