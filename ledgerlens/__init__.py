"""ledgerlens: sales and game-catalog analytics on Spark.

The library loads a regional-sales workbook (order lines plus five lookup
sheets) and a game-store catalog, cleans and joins them, and answers the
business questions a sales or catalog dashboard asks: revenue trends and
seasonality, rankings, margins, order-value distributions, correlations,
budget attainment and catalog KPIs.

Every operator is a plain function from DataFrames (or Columns) to
DataFrames, so plans stay lazy and Catalyst optimizes them end to end.

Subpackages:

- ``sources``: readers and writers (Parquet tables, CSV folders, raw CSV
  exports, workbooks).
- ``operators``: reusable cleaning, relational, profiling and statistics
  operators.
- ``functions``: Column-level helpers (dates, ratios, money labels).
- ``plans``: the sales, game-catalog and wholesale pipelines and reports.
- ``streaming``: incremental, restart-safe versions of the sales build and
  the game CSV ingest.
"""

__version__ = "0.1.0"
