"""Every query with a SQL statement of what it returns matches that SQL.

Each job runs on Spark over the small table set and over the odd set (nulls,
repeated rows, repeated keys); the SQL runs on DuckDB over the same Parquet
files. Rows are compared as multisets, floats to 1e-9 relative.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_for
from ledgerlens.plans import games, sales_dashboard, sales_jobs, sales_planning, sales_repair, sales_reports, wholesale

CASES = {
    "state_header_fix": (sales_jobs.state_header_fix, sales_jobs.STATE_HEADER_FIX_SQL),
    "joined_export": (sales_jobs.joined_export, sales_jobs.JOINED_EXPORT_SQL),
    "fact_build": (sales_jobs.fact_build, sales_jobs.FACT_BUILD_SQL),
    "analysis_table": (sales_jobs.analysis_table, sales_jobs.ANALYSIS_TABLE_SQL),
    "budget_year_profile": (sales_jobs.budget_year_profile, sales_jobs.BUDGET_YEAR_PROFILE_SQL),
    "table_shapes": (sales_jobs.table_shapes, sales_jobs.TABLE_SHAPES_SQL),
    "column_info": (sales_jobs.column_info, sales_jobs.COLUMN_INFO_SQL),
    "null_counts": (sales_jobs.null_counts, sales_jobs.NULL_COUNTS_SQL),
    "years_present": (sales_jobs.years_present, sales_reports.YEARS_PRESENT_SQL),
    "fact_preview": (sales_jobs.fact_preview, sales_reports.FACT_PREVIEW_SQL),
    "monthly_revenue": (sales_jobs.monthly_revenue, sales_reports.MONTHLY_REVENUE_SQL),
    "seasonality": (sales_jobs.seasonality, sales_reports.SEASONALITY_SQL),
    "yearly_revenue_growth": (sales_jobs.yearly_revenue_growth, sales_reports.YEARLY_REVENUE_GROWTH_SQL),
    "top_products": (sales_jobs.top_products, sales_reports.TOP_PRODUCTS_SQL),
    "channel_mix": (sales_jobs.channel_mix, sales_reports.CHANNEL_MIX_SQL),
    "order_aov": (sales_jobs.order_aov, sales_reports.ORDER_AOV_SQL),
    "aov_histogram": (sales_jobs.aov_histogram, sales_reports.AOV_HISTOGRAM_SQL),
    "mean_aov": (sales_jobs.mean_aov, sales_reports.MEAN_AOV_SQL),
    "top_states_revenue": (sales_jobs.top_states_revenue, sales_reports.TOP_STATES_REVENUE_SQL),
    "top_states_orders": (sales_jobs.top_states_orders, sales_reports.TOP_STATES_ORDERS_SQL),
    "bottom_states_revenue": (sales_jobs.bottom_states_revenue, sales_reports.BOTTOM_STATES_REVENUE_SQL),
    "bottom_states_orders": (sales_jobs.bottom_states_orders, sales_reports.BOTTOM_STATES_ORDERS_SQL),
    "warehouse_channel_mix": (sales_jobs.warehouse_channel_mix, sales_reports.WAREHOUSE_CHANNEL_MIX_SQL),
    "channel_margin": (sales_jobs.channel_margin, sales_reports.CHANNEL_MARGIN_SQL),
    "region_revenue": (sales_jobs.region_revenue, sales_reports.REGION_REVENUE_SQL),
    "top_products_profit": (sales_jobs.top_products_profit, sales_reports.TOP_PRODUCTS_PROFIT_SQL),
    "customer_revenue_margin": (sales_jobs.customer_revenue_margin, sales_reports.CUSTOMER_REVENUE_MARGIN_SQL),
    "correlations": (sales_jobs.correlations, sales_reports.CORRELATIONS_SQL),
    "budget_vs_actual": (sales_jobs.budget_vs_actual, sales_reports.BUDGET_VS_ACTUAL_SQL),
    "order_outliers": (sales_jobs.order_outliers, sales_reports.ORDER_OUTLIERS_SQL),
    "concentration": (sales_jobs.concentration, sales_reports.CONCENTRATION_SQL),
    "product_warehouse": (sales_jobs.product_warehouse, sales_reports.PRODUCT_WAREHOUSE_SQL),
    "geo_customers": (sales_jobs.geo_customers, sales_reports.GEO_CUSTOMERS_SQL),
    "wholesale_revenue_by_month": (wholesale.revenue_by_month_job, wholesale.REVENUE_BY_MONTH_SQL),
    "wholesale_top_customers": (wholesale.top_customers_job, wholesale.TOP_CUSTOMERS_SQL),
    "wholesale_top_margin_products": (wholesale.top_margin_products_job, wholesale.TOP_MARGIN_PRODUCTS_SQL),
    "wholesale_below_avg_margin": (wholesale.below_avg_margin_job, wholesale.BELOW_AVG_MARGIN_SQL),
    "wholesale_total_revenue": (wholesale.total_revenue_job, wholesale.TOTAL_REVENUE_SQL),
    "wholesale_total_profit": (wholesale.total_profit_job, wholesale.TOTAL_PROFIT_SQL),
    "wholesale_quantity_sold": (wholesale.quantity_sold_job, wholesale.QUANTITY_SOLD_SQL),
    "wholesale_kpi_card": (wholesale.kpi_card_job, wholesale.KPI_CARD_SQL),
    "game_catalog_clean": (games.catalog_clean_job, games.CLEAN_CATALOG_SQL),
    "game_header_shift": (games.header_shift_job, games.HEADER_SHIFT_SQL),
    "game_missing_report": (games.missing_report_job, games.MISSING_REPORT_SQL),
    "game_missing_summary": (games.missing_summary_job, games.MISSING_SUMMARY_SQL),
    "games_total": (games.total_games_job, games.TOTAL_GAMES_SQL),
    "games_total_owners": (games.total_owners_job, games.TOTAL_OWNERS_SQL),
    "games_avg_price": (games.avg_price_job, games.AVG_PRICE_SQL),
    "games_free_pct": (games.free_pct_job, games.FREE_PCT_SQL),
    "games_kpi_card": (games.kpi_card_job, games.KPI_CARD_SQL),
    "games_released_per_year": (games.released_per_year_job, games.RELEASED_PER_YEAR_SQL),
    "games_owners_by_year": (games.owners_by_year_job, games.OWNERS_BY_YEAR_SQL),
    "games_playtime_by_year": (games.playtime_by_year_job, games.PLAYTIME_BY_YEAR_SQL),
    "games_platform_split": (games.platform_split_job, games.PLATFORM_SPLIT_SQL),
    "games_price_bands": (games.price_bands_job, games.PRICE_BANDS_SQL),
    "games_top_genres": (games.top_genres_job, games.TOP_GENRES_SQL),
    "games_top_categories": (games.top_categories_job, games.TOP_CATEGORIES_SQL),
    "games_most_players": (games.most_players_job, games.MOST_PLAYERS_SQL),
    "games_review_sentiment": (games.review_sentiment_job, games.REVIEW_SENTIMENT_SQL),
    "games_price_vs_reviews": (games.price_vs_reviews_job, games.PRICE_VS_REVIEWS_SQL),
    "monthly_channel_revenue": (sales_jobs.monthly_channel_revenue, sales_reports.MONTHLY_CHANNEL_REVENUE_SQL),
    "customer_order_frequency": (sales_jobs.customer_order_frequency, sales_reports.CUSTOMER_ORDER_FREQUENCY_SQL),
    "channel_seasonality": (sales_jobs.channel_seasonality, sales_reports.CHANNEL_SEASONALITY_SQL),
    "product_lifecycle": (sales_jobs.product_lifecycle, sales_reports.PRODUCT_LIFECYCLE_SQL),
    "line_audit": (sales_planning.line_audit_job, sales_planning.LINE_AUDIT_SQL),
    "product_forecast": (sales_planning.product_forecast_job, sales_planning.PRODUCT_FORECAST_SQL),
    "revenue_bridge": (sales_planning.revenue_bridge_job, sales_planning.REVENUE_BRIDGE_SQL),
    "product_companions": (sales_planning.product_companions_job, sales_planning.PRODUCT_COMPANIONS_SQL),
    "price_response": (sales_planning.price_response_job, sales_planning.PRICE_RESPONSE_SQL),
    "dashboard_cube": (sales_dashboard.dashboard_cube_job, sales_dashboard.DASHBOARD_CUBE_SQL),
    "budget_tracking": (sales_dashboard.budget_tracking_job, sales_dashboard.BUDGET_TRACKING_SQL),
    "market_gaps": (sales_dashboard.market_gaps_job, sales_dashboard.MARKET_GAPS_SQL),
    "customer_cohorts": (sales_dashboard.customer_cohorts_job, sales_dashboard.CUSTOMER_COHORTS_SQL),
    "lines_repair": (sales_repair.lines_repair_job, sales_repair.LINES_REPAIR_SQL),
    "games_publisher_price_mix": (games.publisher_price_mix_job, games.PUBLISHER_PRICE_MIX_SQL),
    "games_developer_leaderboard": (games.developer_leaderboard_job, games.DEVELOPER_LEADERBOARD_SQL),
}

_DUCKS: dict[str, object] = {}


def _duck(folder: str):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(folder)
    return _DUCKS[folder]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), _duck(data_dir), sql)
