"""Table profiles: shapes, column info and missing-value counts.

Every profile is one aggregation pass per table: all per-column counts are
computed together, then the single result row is turned into one row per
column. Only the schema (names, types, positions) is read on the Spark
driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shape(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows, n_cols) for every table, in one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_cols")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _per_column(df: DataFrame, measure, label: str) -> DataFrame:
    """One aggregation of ``measure(col)`` for every column, unpivoted."""
    names = df.columns
    tmp = [f"__c{i}" for i in range(len(names))]
    row = df.toDF(*tmp).agg(*[measure(F.col(t)).alias(t) for t in tmp])
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), F.col(t).cast("bigint").alias(label)
        )
        for i, (n, t) in enumerate(zip(names, tmp))
    ])
    return row.select(F.explode(entries).alias("e")).select("e.*")


def null_counts(df: DataFrame, with_rows: bool = False) -> DataFrame:
    """(position, column_name, n_null) for every column; zero counts included.

    ``with_rows`` adds ``n_rows``, the row count, from the same pass.
    """
    names = df.columns
    tmp = [f"__c{i}" for i in range(len(names))]
    row = df.toDF(*tmp).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(t).isNull()).alias(t) for t in tmp]
    )
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), F.col(t).cast("bigint").alias("n_null"))
        for i, (n, t) in enumerate(zip(names, tmp))
    ])
    out = row.select(F.explode(entries).alias("e"), F.col("__rows").cast("bigint").alias("n_rows"))
    cols = ["e.position", "e.column_name", "n_rows", "e.n_null"] if with_rows else ["e.*"]
    return out.select(*cols)


def info(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, non_null) for every column."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counted = _per_column(df, F.count, "non_null")
    mapping = F.create_map(*[x for n, t in types.items() for x in (F.lit(n), F.lit(t))])
    return counted.select("position", "column_name", mapping[F.col("column_name")].alias("data_type"), "non_null")


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one null: count and percent of rows, most first.

    The rank is computed over the per-column rows (one per column of the
    table), a list bounded by the schema.
    """
    from pyspark.sql import Window

    names = df.columns
    tmp = [f"__c{i}" for i in range(len(names))]
    row = df.toDF(*tmp).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(t).isNull()).alias(t) for t in tmp]
    )
    entries = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(t).cast("bigint").alias("missing_count"))
        for n, t in zip(names, tmp)
    ])
    rows = row.select(F.explode(entries).alias("e"), "__rows").select("e.*", "__rows")
    rows = rows.filter(F.col("missing_count") > 0).select(
        "column_name", "missing_count",
        (F.col("missing_count") / F.col("__rows") * 100).alias("missing_pct"),
    )
    w = Window.orderBy(F.desc("missing_count"), F.asc("column_name"))
    return rows.select(F.row_number().over(w).alias("rank"), "column_name", "missing_count", "missing_pct")


def missing_summary(df: DataFrame) -> DataFrame:
    """(total_rows, columns_with_missing) in one row."""
    tmp = [f"__c{i}" for i in range(len(df.columns))]
    row = df.toDF(*tmp).agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count_if(F.col(t).isNull()).alias(t) for t in tmp]
    )
    with_gaps = reduce(lambda a, b: a + b, [F.when(F.col(t) > 0, 1).otherwise(0) for t in tmp], F.lit(0))
    return row.select(F.col("total_rows").cast("bigint"), with_gaps.cast("int").alias("columns_with_missing"))
