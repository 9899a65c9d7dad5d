"""Key checks for the keyed summaries: NULL key parts and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_parts(key: list[str]):
    """The key as an array of text, dates as ``yyyy-MM-dd``, NULL parts kept as NULL elements."""
    return F.array(*[F.col(k).cast("string") for k in key])


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per distinct key that has a NULL part or occurs in more than one row.

    Columns: the key columns, ``key_parts``, ``n_rows`` and ``reason``
    (``null_key`` if any part is NULL, else ``repeated_key``). NULL parts
    group together. The partial aggregation before the shuffle keeps a
    repeated hot key to one row per task.
    """
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") > 1) | any_null)
        .select(
            *key,
            key_parts(key).alias("key_parts"),
            "n_rows",
            F.when(any_null, "null_key").otherwise("repeated_key").alias("reason"),
        )
    )


class KeyViolation(ValueError):
    """Raised when keys to be written have a NULL part or repeat."""


def require_valid_keys(df: DataFrame, key: list[str], what: str = "summary") -> None:
    """Raise ``KeyViolation`` before any write when a key is NULL in part or repeated.

    Only the first few offending keys are brought to the driver, for the message.
    """
    bad = key_violations(df, key).select("key_parts", "n_rows", "reason").limit(5).collect()
    if bad:
        shown = "; ".join(f"{r['reason']} {r['key_parts']} x{r['n_rows']}" for r in bad)
        raise KeyViolation(f"{what}: invalid keys ({shown})")
