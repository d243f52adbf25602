"""Run one job over a folder of source tables and write its result.

    python -m ledgerlens JOB TABLES_FOLDER OUTPUT_FOLDER [--format parquet|csv]
    python -m ledgerlens --list

Under ``spark-submit`` the session takes the cluster's settings; set
``spark.checkpoint.dir`` to a shared folder for the jobs that store tables.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlens.plans import branch_workbooks, game_refresh, games, sales_jobs, sales_planning, similar_games, wholesale, wholesale_dataset
from ledgerlens.sources import game_csv
from ledgerlens.sources.csv_io import read_csv, write_csv

JOBS = {
    "sales.state_table": sales_jobs.state_header_fix,
    "sales.joined_export": sales_jobs.joined_export,
    "sales.fact_build": sales_jobs.fact_build,
    "sales.analysis_table": sales_jobs.analysis_table,
    "sales.budget_year_profile": sales_jobs.budget_year_profile,
    "sales.table_shapes": sales_jobs.table_shapes,
    "sales.column_info": sales_jobs.column_info,
    "sales.null_counts": sales_jobs.null_counts,
    "sales.years_present": sales_jobs.years_present,
    "sales.preview": sales_jobs.fact_preview,
    "sales.monthly_revenue": sales_jobs.monthly_revenue,
    "sales.monthly_channel_revenue": sales_jobs.monthly_channel_revenue,
    "sales.seasonality": sales_jobs.seasonality,
    "sales.channel_seasonality": sales_jobs.channel_seasonality,
    "sales.yearly_growth": sales_jobs.yearly_revenue_growth,
    "sales.top_products": sales_jobs.top_products,
    "sales.top_products_profit": sales_jobs.top_products_profit,
    "sales.channel_mix": sales_jobs.channel_mix,
    "sales.channel_margin": sales_jobs.channel_margin,
    "sales.warehouse_channel_mix": sales_jobs.warehouse_channel_mix,
    "sales.region_revenue": sales_jobs.region_revenue,
    "sales.order_aov": sales_jobs.order_aov,
    "sales.aov_histogram": sales_jobs.aov_histogram,
    "sales.aov_density": sales_jobs.aov_density,
    "sales.aov_stats": sales_jobs.aov_stats,
    "sales.mean_aov": sales_jobs.mean_aov,
    "sales.aov_quantiles_approx": sales_jobs.aov_quantiles_approx,
    "sales.top_states_revenue": sales_jobs.top_states_revenue,
    "sales.top_states_orders": sales_jobs.top_states_orders,
    "sales.bottom_states_revenue": sales_jobs.bottom_states_revenue,
    "sales.bottom_states_orders": sales_jobs.bottom_states_orders,
    "sales.state_orders_approx": sales_jobs.state_orders_approx,
    "sales.customer_revenue_margin": sales_jobs.customer_revenue_margin,
    "sales.customer_order_frequency": sales_jobs.customer_order_frequency,
    "sales.customer_segments": sales_jobs.customer_segments,
    "sales.correlations": sales_jobs.correlations,
    "sales.revenue_regression": sales_jobs.revenue_driver_regression,
    "sales.budget_vs_actual": sales_jobs.budget_vs_actual,
    "sales.order_outliers": sales_jobs.order_outliers,
    "sales.concentration": sales_jobs.concentration,
    "sales.product_warehouse": sales_jobs.product_warehouse,
    "sales.product_lifecycle": sales_jobs.product_lifecycle,
    "sales.geo_customers": sales_jobs.geo_customers,
    "sales.line_audit": sales_planning.line_audit_job,
    "sales.product_forecast": sales_planning.product_forecast_job,
    "sales.revenue_bridge": sales_planning.revenue_bridge_job,
    "sales.product_companions": sales_planning.product_companions_job,
    "sales.price_response": sales_planning.price_response_job,
    "sales.branch_workbooks": branch_workbooks.consolidate_job,
    "sales.workbook_sheets": branch_workbooks.load_job,
    "wholesale.clean_dataset": wholesale_dataset.dataset_clean_job,
    "wholesale.load_dataset": wholesale_dataset.dataset_load_job,
    "wholesale.sales_view": wholesale_dataset.sales_view_job,
    "wholesale.revenue_by_month": wholesale.revenue_by_month_job,
    "wholesale.top_customers": wholesale.top_customers_job,
    "wholesale.top_margin_products": wholesale.top_margin_products_job,
    "wholesale.below_avg_margin": wholesale.below_avg_margin_job,
    "wholesale.kpis": wholesale.kpi_card_job,
    "games.refresh_catalog": game_refresh.refresh_job,
    "games.clean_catalog": games.catalog_clean_job,
    "games.header_shift": games.header_shift_job,
    "games.missing_report": games.missing_report_job,
    "games.missing_summary": games.missing_summary_job,
    "games.kpis": games.kpi_card_job,
    "games.released_per_year": games.released_per_year_job,
    "games.owners_by_year": games.owners_by_year_job,
    "games.playtime_by_year": games.playtime_by_year_job,
    "games.platform_split": games.platform_split_job,
    "games.price_bands": games.price_bands_job,
    "games.price_vs_reviews": games.price_vs_reviews_job,
    "games.top_genres": games.top_genres_job,
    "games.top_categories": games.top_categories_job,
    "games.most_players": games.most_players_job,
    "games.publisher_price_mix": games.publisher_price_mix_job,
    "games.developer_leaderboard": games.developer_leaderboard_job,
    "games.similar": similar_games.similar_games_job,
    "games.review_sentiment": games.review_sentiment_job,
    "games.ingest_csv_exports": game_csv.ingest_job,
}


def run(spark: SparkSession, job: str, tables: str, output: str, fmt: str = "parquet") -> int:
    """Run a job and write its result; returns the number of rows written."""
    result = JOBS[job](spark, tables)
    if fmt == "csv":
        write_csv(result, output)
        return read_csv(spark, output, result.schema).count()
    result.write.parquet(output)
    return spark.read.parquet(output).count()


def main(argv: list[str] | None = None) -> int:
    """Command-line entry: list the jobs, or run one and report the rows written."""
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), metavar="JOB")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        width = max(map(len, JOBS))
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}".rstrip())
        return 0
    if not (args.tables and args.output):
        parser.error("JOB needs TABLES_FOLDER and OUTPUT_FOLDER")
    spark = SparkSession.builder.appName(f"ledgerlens {args.job}").getOrCreate()
    n = run(spark, args.job, args.tables, args.output, args.format)
    print(f"{args.job}: {n} rows written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
