"""Lookups, grouped measures, rankings and ordering.

Joins are left lookups from a large fact table into dimension tables. Spark
chooses between a broadcast and a shuffle by the dimension's size in bytes
(``spark.sql.autoBroadcastJoinThreshold``), and adaptive execution splits the
partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import money_sum, steady_mean
from ledgerlens.session import materialize, shared_dir

# Largest result, in rows, that is ranked inside a single task.
SINGLE_TASK_MAX_ROWS = 100_000


def lookup(fact: DataFrame, dim: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left outer equi-join of ``fact`` to ``dim``; both key columns are kept.

    A fact key that is null or finds no row keeps nulls for the dimension's
    columns; a key listed k times in the dimension repeats the fact row k
    times. Spark broadcasts the dimension if its files are small enough, and
    else shuffles both sides and splits the partitions of hot keys.
    """
    return fact.join(dim, fact[left_on] == dim[right_on], "left")


def sum_by(df: DataFrame, key: str | Column, value: str, alias: str | None = None) -> DataFrame:
    """Grouped sum of a money column, null keys left out."""
    k = F.col(key) if isinstance(key, str) else key
    return df.filter(k.isNotNull()).groupBy(k).agg(money_sum(value).alias(alias or value))


def mean_by(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Grouped mean over non-null values, null keys left out."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(steady_mean(value).alias(alias or value))


def summarize(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Several named measures at once; groups with a null key are left out."""
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    aggs = [m.alias(name) for name, m in measures.items()]
    return kept.groupBy(*keys).agg(*aggs) if keys else kept.agg(*aggs)


def distinct_values(df: DataFrame, expr: Column, alias: str) -> DataFrame:
    """Sorted distinct non-null values of an expression."""
    return df.select(expr.alias(alias)).filter(F.col(alias).isNotNull()).distinct().orderBy(alias)


def order_columns(by: list[tuple[str, bool]]) -> list[Column]:
    """Sort columns for (name, descending) pairs; nulls always sort last."""
    return [F.desc_nulls_last(c) if desc else F.asc_nulls_last(c) for c, desc in by]


def ranked(df: DataFrame, by: list[tuple[str, bool]], k: int | None = None,
           rank_col: str = "rank", stored: bool = False) -> DataFrame:
    """Rows in the given order with a 1-based rank column in front.

    With ``k`` the result keeps the first k rows: Spark plans the sort and
    limit as a per-partition top-k followed by one merge of at most
    k x partitions rows, so no task ever holds the whole input. Without ``k``
    every row is ranked: the rows are stored once (unless ``stored`` says
    they already are), then a result proven small is numbered in one task and
    a larger one by :func:`sorted_with_position`.
    """
    order = order_columns(by)
    if k is not None:
        top = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.select(F.row_number().over(w).alias(rank_col), *df.columns)
    if not stored:
        df = materialize(df)
    if df.count() <= SINGLE_TASK_MAX_ROWS:
        w = Window.orderBy(*order)
        return df.select(F.row_number().over(w).alias(rank_col), *df.columns)
    return sorted_with_position(df, order, rank_col)


def top_k(df: DataFrame, measure: str, k: int = 10, tiebreak: str | None = None,
          rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest measure, nulls last, ties by ``tiebreak``."""
    by = [(measure, True)] + ([(tiebreak, False)] if tiebreak else [])
    return ranked(df, by, k, rank_col)


def bottom_k(df: DataFrame, measure: str, k: int = 10, tiebreak: str | None = None,
             rank_col: str = "rank") -> DataFrame:
    """The k rows with the smallest measure, nulls last, ties by ``tiebreak``."""
    by = [(measure, False)] + ([(tiebreak, False)] if tiebreak else [])
    return ranked(df, by, k, rank_col)


def sorted_with_position(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Globally sorted rows with a 1-based position, without a single-task window.

    The rows are range partitioned, sorted and checkpointed to the shared
    folder, so that both passes below see the same partitions. Each
    partition's row count (one number per partition reaches the Spark
    driver) gives the offset of its first row; rows are then numbered within
    their partition.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = df.columns
    sorted_df = (
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("__pid").count().collect()
    offsets, running = [], 0
    for r in sorted(counts, key=lambda r: r["__pid"]):
        offsets.append((r["__pid"], running))
        running += r["count"]
    offset_df = spark.createDataFrame(offsets, "__pid int, __offset long")
    w = Window.partitionBy("__pid").orderBy("__seq")
    numbered = sorted_df.join(F.broadcast(offset_df), "__pid").withColumn(
        position_col, (F.col("__offset") + F.row_number().over(w)).cast("int")
    )
    return numbered.select(position_col, *cols).orderBy(position_col)


def reindex(df: DataFrame, key: str, labels: list, position_col: str = "position") -> DataFrame:
    """Rows ordered by a given list of key values.

    A listed value with no row gets a row of nulls; rows whose key is not
    listed are dropped.
    """
    spark = df.sparkSession
    domain = spark.createDataFrame(
        [(i + 1, v) for i, v in enumerate(labels)], f"{position_col} int, {key} {dict(df.dtypes)[key]}"
    )
    return domain.join(df, key, "left").orderBy(position_col)


def sort_by(df: DataFrame, col: str, descending: bool = True, tiebreak: str | None = None) -> DataFrame:
    """Rows ordered by a measure, nulls last, ties broken by ``tiebreak`` ascending."""
    by = [(col, descending)] + ([(tiebreak, False)] if tiebreak else [])
    return df.orderBy(*order_columns(by))


def head(df: DataFrame, n: int, order_by: list[tuple[str, bool]] | None = None) -> DataFrame:
    """The first n rows; repeatable only with an order (then a per-task top-n)."""
    return df.orderBy(*order_columns(order_by)).limit(n) if order_by else df.limit(n)


def with_share(grouped: DataFrame, value: str, share_col: str = "share_pct",
               total_col: str | None = None) -> DataFrame:
    """Each row's percentage of the column's total over all rows.

    The total comes from a one-row aggregation first. A zero total gives null
    shares.
    """
    total = F.lit(grouped.agg(F.sum(value).alias("t")).first()["t"]).cast(grouped.select(F.sum(value)).schema[0].dataType)
    out = grouped.withColumn("__total", total)
    out = out.withColumn(share_col, F.try_divide(F.col(value).cast("double"), F.col("__total").cast("double")) * 100)
    if total_col:
        out = out.withColumnRenamed("__total", total_col)
        return out
    return out.drop("__total")
