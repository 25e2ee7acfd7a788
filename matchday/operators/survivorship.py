"""Record survivorship: choose the best version of each entity.

Both operators are plain aggregations (``min_by`` over an ordering struct),
not windows. Spark runs them with map-side partial aggregation, so a key that
holds a large share of all rows is reduced inside every map task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordering(*keys: Column) -> Column:
    """Struct of ascending sort keys (build descending or nulls-last keys
    with :mod:`matchday.functions.text`)."""
    return F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])


def best_row(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str]) -> DataFrame:
    """One whole row per key: the row whose ``order`` is smallest.

    Null keys form a group of their own, as in SQL GROUP BY.
    """
    row = F.struct(*[F.col(c) for c in columns])
    picked = (df.select(*keys, order.alias("_order"), row.alias("_row"))
              .groupBy(*keys)
              .agg(F.min_by("_row", "_order").alias("_best")))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col("_best")[c].alias(c) for c in columns if c not in keys])


def first_non_null(df: DataFrame, keys: Sequence[str], order: Column,
                   columns: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Per key and per column, the value of the best row where it is not null.

    Columns are filled independently, so different columns may come from
    different rows. ``extra`` adds further aggregate expressions.
    """
    staged = df.withColumn("_order", order)
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c)
            for c in columns]
    return staged.groupBy(*keys).agg(*aggs, *extra)
