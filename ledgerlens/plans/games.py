"""The game-catalog pipeline: cleaning, profiling and dashboard measures.

The catalog export carries one row per store listing. Cleaning drops the
columns the dashboard never uses, fills missing labels, normalizes names and
puts ``app_id`` first. The measures count each game once: listings repeated
with the same ``app_id`` are identical copies, so the catalog is reduced to
one row per ``app_id`` (after projecting only the columns a measure needs; the
reduction is partially aggregated, so a hot id never lands whole on one task).

Derived fields:

- owners: midpoint of the ``low - high`` owner range text;
- release year: from ``Mon d, yyyy`` or ``Mon yyyy`` dates;
- genres and categories: comma-separated lists, trimmed, ``'None'`` filler
  and empty items dropped, each item counted once per game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import (
    MONEY_SUM_TYPE, owners_midpoint, percent, release_year, split_list, steady_mean,
)
from ledgerlens.operators.cleaning import (
    clean_names, copy_column, drop_columns, fill_missing, move_to_front, shift_headers,
)
from ledgerlens.operators import profiling
from ledgerlens.operators.relational import ranked
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import load_game_catalog

# Columns of the catalog export that no report uses (normalized names). The
# last one is the fused "DiscountDLC count" label of the raw export.
UNUSED_COLUMNS = [
    "header_image", "website", "support_url", "support_email", "metacritic_url",
    "screenshots", "movies", "about_the_game", "full_audio_languages", "notes",
    "score_rank", "discountdlc_count",
]

# Fill values for missing labels.
LABEL_FILLS = {
    "tags": "None", "genres": "None", "categories": "None",
    "developers": "Unknown", "publishers": "Unknown",
}

# Price bands: (band number, label, lower edge inclusive, upper edge exclusive).
PRICE_BANDS = [
    (1, "free", None, None),
    (2, "under 5", 0.0, 5.0),
    (3, "5-10", 5.0, 10.0),
    (4, "10-20", 10.0, 20.0),
    (5, "20-40", 20.0, 40.0),
    (6, "40+", 40.0, None),
]

PLATFORMS = ["windows", "mac", "linux"]


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Drop unused columns, fill missing labels, normalize names, ``app_id`` first."""
    named = clean_names(catalog)
    kept = drop_columns(named, UNUSED_COLUMNS)
    filled = fill_missing(kept, LABEL_FILLS)
    return move_to_front(filled, "app_id")


def literal_header_shift(cleaned: DataFrame) -> DataFrame:
    """Each column takes its right neighbour's name, the last values are dropped,
    and ``app_id`` (a copy of the first column) is put back in front."""
    shifted = shift_headers(cleaned, 1)
    with_id = copy_column(shifted, 0, cleaned.columns[0])
    return move_to_front(with_id, cleaned.columns[0])


def profiled_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog with unused columns dropped, before any fill."""
    return drop_columns(clean_names(catalog), UNUSED_COLUMNS)


def games(catalog: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ``app_id`` with the given columns."""
    keep = ["app_id"] + [c for c in cols if c != "app_id"]
    return catalog.select(*keep).dropDuplicates(["app_id"])


def total_games(catalog: DataFrame) -> DataFrame:
    """Number of distinct games (app ids) in the catalog."""
    return catalog.agg(F.count_distinct("app_id").alias("total_games"))


def total_owners(catalog: DataFrame) -> DataFrame:
    """Sum over games of the owner-range midpoints; 0 when no game has a range."""
    g = games(catalog, ["estimated_owners"])
    return g.agg(F.coalesce(F.sum(owners_midpoint("estimated_owners")), F.lit(0.0)).alias("total_owners"))


def _avg_price() -> F.Column:
    return F.avg(F.col("price").cast(MONEY_SUM_TYPE)).cast("double")


def _free_pct() -> F.Column:
    return percent(F.count_if(F.col("price") == 0), F.count(F.lit(1)))


def avg_price(catalog: DataFrame) -> DataFrame:
    """Mean list price of the games, free games included; null when no game has a price."""
    return games(catalog, ["price"]).agg(_avg_price().alias("avg_price"))


def free_pct(catalog: DataFrame) -> DataFrame:
    """Percentage of games whose price is 0; games without a price count in the denominator."""
    return games(catalog, ["price"]).agg(_free_pct().alias("free_pct"))


def kpi_card(catalog: DataFrame) -> DataFrame:
    """Games, owners, average price and free share in one row, one pass."""
    g = games(catalog, ["estimated_owners", "price"])
    return g.agg(
        F.count(F.lit(1)).alias("total_games"),
        F.coalesce(F.sum(owners_midpoint("estimated_owners")), F.lit(0.0)).alias("total_owners"),
        _avg_price().alias("avg_price"),
        _free_pct().alias("free_pct"),
    )


def _by_year(catalog: DataFrame, cols: list[str]) -> DataFrame:
    g = games(catalog, ["release_date"] + cols)
    return g.withColumn("release_year", release_year("release_date")).filter(F.col("release_year").isNotNull())


def released_per_year(catalog: DataFrame) -> DataFrame:
    """Games per release year (games without a readable year left out)."""
    return _by_year(catalog, []).groupBy("release_year").agg(F.count(F.lit(1)).alias("n_games"))


def owners_by_year(catalog: DataFrame) -> DataFrame:
    """Mean owner-range midpoint of the games released in each year."""
    return _by_year(catalog, ["estimated_owners"]).groupBy("release_year").agg(
        F.avg(owners_midpoint("estimated_owners")).alias("avg_owners")
    )


def playtime_by_year(catalog: DataFrame) -> DataFrame:
    """Mean average playtime (minutes) of the games released in each year."""
    return _by_year(catalog, ["average_playtime_forever"]).groupBy("release_year").agg(
        F.avg(F.col("average_playtime_forever").cast("double")).alias("avg_playtime")
    )


def platform_split(catalog: DataFrame) -> DataFrame:
    """Games per supported platform and their percentage of all games."""
    g = games(catalog, PLATFORMS)
    counts = g.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(p)).alias(p) for p in PLATFORMS])
    rows = F.array(*[
        F.struct(F.lit(p).alias("platform"), F.col(p).cast("bigint").alias("n_games")) for p in PLATFORMS
    ])
    return counts.select(F.explode(rows).alias("r"), "n").select(
        "r.platform", "r.n_games", percent("r.n_games", "n").alias("pct_of_games")
    )


def price_bands(catalog: DataFrame) -> DataFrame:
    """Games per price band (six bands, always) and each band's share."""
    spark = catalog.sparkSession
    g = games(catalog, ["price"]).filter(F.col("price").isNotNull())
    band = price_band(F.col("price"))
    # At most seven rows (six bands and a row for prices outside them), so the
    # totals below are windows over a bounded table.
    counts = g.groupBy(band.alias("band_no")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy()))
    bands = spark.createDataFrame([(no, label) for no, label, _, _ in PRICE_BANDS], "band_no int, band string")
    joined = bands.join(counts, "band_no", "left").withColumn(
        "total", F.max("total").over(Window.partitionBy())
    )
    return joined.select(
        "band_no", "band", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_games"),
        percent(F.coalesce("n", F.lit(0)), "total").alias("share_pct"),
    )


def price_band(price: F.Column) -> F.Column:
    """Band number 1-6 of a price (see PRICE_BANDS); null for a negative or null price."""
    band = F.when(price == 0, 1)
    for no, _, lo, hi in PRICE_BANDS[1:]:
        cond = price >= F.lit(lo) if lo else price > F.lit(0.0)
        if hi is not None:
            cond = cond & (price < F.lit(hi))
        band = band.when(cond, no)
    return band


def price_vs_reviews(catalog: DataFrame) -> DataFrame:
    """Per price band: games with a price and at least one vote, and their
    unweighted mean share of positive votes; all six bands, empty ones with
    0 games and a null mean."""
    spark = catalog.sparkSession
    g = games(catalog, ["price", "positive", "negative"]).filter(
        F.col("price").isNotNull() & F.col("positive").isNotNull() & F.col("negative").isNotNull()
        & ((F.col("positive") + F.col("negative")) > 0)
    )
    stats = g.groupBy(price_band(F.col("price")).alias("band_no")).agg(
        F.count(F.lit(1)).alias("n"), steady_mean(percent("positive", F.col("positive") + F.col("negative"))).alias("m")
    )
    bands = spark.createDataFrame([(no, label) for no, label, _, _ in PRICE_BANDS], "band_no int, band string")
    return bands.join(stats, "band_no", "left").select(
        "band_no", "band", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_games"),
        F.col("m").alias("avg_positive_pct"),
    )


def _top_labels(catalog: DataFrame, source: str, label: str, k: int) -> DataFrame:
    g = games(catalog, [source]).filter(F.col(source).isNotNull())
    counts = g.select(F.explode(split_list(source)).alias(label)).groupBy(label).agg(
        F.count(F.lit(1)).alias("n_games")
    )
    return ranked(counts, [("n_games", True), (label, False)], k)


def top_genres(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k genres carried by the most games, each game counted once per genre."""
    return _top_labels(catalog, "genres", "genre", k)


def top_categories(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k store categories carried by the most games."""
    return _top_labels(catalog, "categories", "category", k)


def publisher_price_mix(catalog: DataFrame) -> DataFrame:
    """Games per publisher and price band, with the band's share of the publisher's games.

    A game counts once for every publisher it lists.
    """
    priced = games(catalog, ["publishers", "price"]).withColumn("band_no", price_band(F.col("price"))).filter("band_no is not null")
    credited = priced.select(F.explode(split_list("publishers", "Unknown")).alias("publisher"), "band_no")
    counts = credited.groupBy("publisher", "band_no").agg(F.count(F.lit(1)).alias("n_games"))
    label = F.element_at(F.array(*[F.lit(name) for _, name, _, _ in PRICE_BANDS]), F.col("band_no"))
    total = F.sum("n_games").over(Window.partitionBy("publisher"))
    return counts.select("publisher", "band_no", label.alias("band"), "n_games", percent("n_games", total).alias("share_pct"))


def developer_leaderboard(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Developers ranked by games released, then total estimated owners.

    Every developer listed on a game (comma-separated) is credited with it
    once. positive_pct is the share of positive votes over all of the
    developer's games (vote-weighted), null without votes.
    """
    g = games(catalog, ["developers", "estimated_owners", "positive", "negative"]).filter(
        F.col("developers").isNotNull()
    )
    credited = g.select(
        F.explode(split_list("developers", "Unknown")).alias("developer"),
        owners_midpoint("estimated_owners").alias("owners"), "positive", "negative",
    )
    per_dev = credited.groupBy("developer").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.coalesce(F.sum("owners"), F.lit(0.0)).alias("total_owners"),
        percent(F.sum("positive"), F.sum(F.col("positive") + F.col("negative"))).alias("positive_pct"),
    )
    return ranked(per_dev, [("n_games", True), ("total_owners", True), ("developer", False)], k)


def most_players(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k games with the highest peak concurrent players."""
    g = games(catalog, ["name", "peak_ccu"]).filter(F.col("peak_ccu").isNotNull())
    return ranked(g, [("peak_ccu", True), ("app_id", False)], k).select("rank", "app_id", "name", "peak_ccu")


def review_sentiment(catalog: DataFrame, k: int = 10, min_reviews: int = 100) -> DataFrame:
    """Best share of positive votes among games with at least ``min_reviews`` votes."""
    g = games(catalog, ["name", "positive", "negative"]).filter(
        F.col("positive").isNotNull() & F.col("negative").isNotNull()
    )
    g = g.withColumn("n_reviews", (F.col("positive") + F.col("negative")).cast("bigint")).filter(
        F.col("n_reviews") >= min_reviews
    ).withColumn("positive_pct", percent("positive", "n_reviews"))
    top = ranked(g, [("positive_pct", True), ("n_reviews", True), ("app_id", False)], k)
    return top.select("rank", "app_id", "name", "n_reviews", "positive_pct")


# Runnable jobs: (session, folder of source tables) -> DataFrame.


def catalog_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the catalog, store it as Parquet and export it as CSV."""
    from ledgerlens.plans.sales_jobs import write_table_and_csv

    cleaned = clean_catalog(load_game_catalog(spark, folder, infer=True))
    return write_table_and_csv(cleaned, new_run_dir(spark, "game_catalog"))


def header_shift_job(spark, folder):
    """The cleaned catalog with the literal one-place header shift applied."""
    return literal_header_shift(clean_catalog(load_game_catalog(spark, folder, infer=True)))


def missing_report_job(spark, folder):
    """Columns of the catalog (unused ones dropped) with missing values, most first."""
    return profiling.missing_report(profiled_catalog(load_game_catalog(spark, folder, infer=True)))


def missing_summary_job(spark, folder):
    """Total rows and number of columns with missing values in the catalog."""
    return profiling.missing_summary(profiled_catalog(load_game_catalog(spark, folder, infer=True)))


def _job(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(load_game_catalog(spark, folder))

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


total_games_job = _job(total_games)
total_owners_job = _job(total_owners)
avg_price_job = _job(avg_price)
free_pct_job = _job(free_pct)
kpi_card_job = _job(kpi_card)
released_per_year_job = _job(released_per_year)
owners_by_year_job = _job(owners_by_year)
playtime_by_year_job = _job(playtime_by_year)
platform_split_job = _job(platform_split)
price_bands_job = _job(price_bands)
top_genres_job = _job(top_genres)
top_categories_job = _job(top_categories)
most_players_job = _job(most_players)
review_sentiment_job = _job(review_sentiment)
price_vs_reviews_job = _job(price_vs_reviews)
publisher_price_mix_job = _job(publisher_price_mix)
developer_leaderboard_job = _job(developer_leaderboard)


# SQL statements (DuckDB) of the measures, over a view named game_catalog.

CLEAN_CATALOG_SQL = """
SELECT app_id, name, release_date, estimated_owners, peak_ccu, required_age, price, dlc_count,
       supported_languages, reviews, windows, mac, linux, metacritic_score, user_score, positive,
       negative, achievements, recommendations, average_playtime_forever, average_playtime_two_weeks,
       median_playtime_forever, median_playtime_two_weeks,
       coalesce(developers, 'Unknown') AS developers, coalesce(publishers, 'Unknown') AS publishers,
       coalesce(categories, 'None') AS categories, coalesce(genres, 'None') AS genres,
       coalesce(tags, 'None') AS tags
FROM game_catalog
"""

HEADER_SHIFT_SQL = """
SELECT app_id, app_id AS name, name AS release_date, release_date AS estimated_owners,
       estimated_owners AS peak_ccu, peak_ccu AS required_age, required_age AS price, price AS dlc_count,
       dlc_count AS supported_languages, supported_languages AS reviews, reviews AS windows,
       windows AS mac, mac AS linux, linux AS metacritic_score, metacritic_score AS user_score,
       user_score AS positive, positive AS negative, negative AS achievements,
       achievements AS recommendations, recommendations AS average_playtime_forever,
       average_playtime_forever AS average_playtime_two_weeks,
       average_playtime_two_weeks AS median_playtime_forever,
       median_playtime_forever AS median_playtime_two_weeks, median_playtime_two_weeks AS developers,
       coalesce(developers, 'Unknown') AS publishers, coalesce(publishers, 'Unknown') AS categories,
       coalesce(categories, 'None') AS genres, coalesce(genres, 'None') AS tags
FROM game_catalog
"""

PROFILED_COLUMNS = [
    "app_id", "name", "release_date", "estimated_owners", "peak_ccu", "required_age", "price",
    "dlc_count", "supported_languages", "reviews", "windows", "mac", "linux", "metacritic_score",
    "user_score", "positive", "negative", "achievements", "recommendations",
    "average_playtime_forever", "average_playtime_two_weeks", "median_playtime_forever",
    "median_playtime_two_weeks", "developers", "publishers", "categories", "genres", "tags",
]

_MISSING_CTE = "WITH m AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
    f"count(*) AS n FROM game_catalog"
    for c in PROFILED_COLUMNS
) + "\n)"

MISSING_REPORT_SQL = _MISSING_CTE + """
SELECT CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INTEGER) AS rank,
       column_name, missing_count, missing_count / n * 100 AS missing_pct
FROM m WHERE missing_count > 0
"""

MISSING_SUMMARY_SQL = _MISSING_CTE + """
SELECT (SELECT count(*) FROM game_catalog) AS total_rows,
       CAST(count(*) FILTER (WHERE missing_count > 0) AS INTEGER) AS columns_with_missing
FROM m
"""

GAMES_CTE = """WITH games AS (SELECT DISTINCT * EXCLUDE (about_the_game) FROM game_catalog),
owners AS (
  SELECT *, CASE WHEN regexp_full_match(estimated_owners, '(\\d+) - (\\d+)')
            THEN (CAST(regexp_extract(estimated_owners, '^(\\d+) - (\\d+)$', 1) AS DOUBLE)
                + CAST(regexp_extract(estimated_owners, '^(\\d+) - (\\d+)$', 2) AS DOUBLE)) / 2 END AS owners,
         CASE WHEN regexp_full_match(release_date,
                   '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\\d{1,2}, )?(\\d{4})')
              THEN CAST(regexp_extract(release_date, '(\\d{4})$', 1) AS INTEGER) END AS release_year
  FROM games
)"""

TOTAL_GAMES_SQL = "SELECT count(DISTINCT app_id) AS total_games FROM game_catalog"

TOTAL_OWNERS_SQL = GAMES_CTE + "\nSELECT coalesce(sum(owners), 0) AS total_owners FROM owners"

AVG_PRICE_SQL = GAMES_CTE + "\nSELECT CAST(avg(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS avg_price FROM games"

FREE_PCT_SQL = GAMES_CTE + """
SELECT count(*) FILTER (WHERE price = 0) / nullif(count(*), 0) * 100 AS free_pct FROM games"""

KPI_CARD_SQL = GAMES_CTE + """
SELECT count(*) AS total_games, coalesce(sum(owners), 0) AS total_owners,
       CAST(avg(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS avg_price,
       count(*) FILTER (WHERE price = 0) / nullif(count(*), 0) * 100 AS free_pct
FROM owners"""

RELEASED_PER_YEAR_SQL = GAMES_CTE + """
SELECT release_year, count(*) AS n_games FROM owners WHERE release_year IS NOT NULL GROUP BY 1"""

OWNERS_BY_YEAR_SQL = GAMES_CTE + """
SELECT release_year, avg(owners) AS avg_owners FROM owners WHERE release_year IS NOT NULL GROUP BY 1"""

PLAYTIME_BY_YEAR_SQL = GAMES_CTE + """
SELECT release_year, avg(average_playtime_forever) AS avg_playtime FROM owners
WHERE release_year IS NOT NULL GROUP BY 1"""

PLATFORM_SPLIT_SQL = GAMES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{p}' AS platform, count(*) FILTER (WHERE {p}) AS n_games, "
    f"count(*) FILTER (WHERE {p}) / nullif(count(*), 0) * 100 AS pct_of_games FROM games"
    for p in PLATFORMS
)

PRICE_BANDS_SQL = GAMES_CTE + """,
priced AS (SELECT price FROM games WHERE price IS NOT NULL),
banded AS (
  SELECT CASE WHEN price = 0 THEN 1 WHEN price > 0 AND price < 5 THEN 2 WHEN price >= 5 AND price < 10 THEN 3
              WHEN price >= 10 AND price < 20 THEN 4 WHEN price >= 20 AND price < 40 THEN 5
              WHEN price >= 40 THEN 6 END AS band_no
  FROM priced
),
bands AS (SELECT * FROM (VALUES (1, 'free'), (2, 'under 5'), (3, '5-10'), (4, '10-20'), (5, '20-40'), (6, '40+'))
          t(band_no, band))
SELECT CAST(b.band_no AS INTEGER) AS band_no, b.band,
       (SELECT count(*) FROM banded x WHERE x.band_no = b.band_no) AS n_games,
       (SELECT count(*) FROM banded x WHERE x.band_no = b.band_no) / nullif((SELECT count(*) FROM priced), 0) * 100
         AS share_pct
FROM bands b"""


def _top_labels_sql(source: str, label: str) -> str:
    return GAMES_CTE + f""",
items AS (
  SELECT DISTINCT app_id, trim(item, ' \t\n\r') AS {label}
  FROM games, unnest(string_split({source}, ',')) t(item)
  WHERE {source} IS NOT NULL
),
counted AS (SELECT {label}, count(*) AS n_games FROM items WHERE {label} <> '' AND {label} <> 'None' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_games DESC, {label}) AS INTEGER) AS rank, {label}, n_games
FROM counted ORDER BY n_games DESC, {label} LIMIT 10"""


TOP_GENRES_SQL = _top_labels_sql("genres", "genre")
TOP_CATEGORIES_SQL = _top_labels_sql("categories", "category")

MOST_PLAYERS_SQL = GAMES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY peak_ccu DESC, app_id) AS INTEGER) AS rank, app_id, name, peak_ccu
FROM games WHERE peak_ccu IS NOT NULL ORDER BY peak_ccu DESC, app_id LIMIT 10"""

REVIEW_SENTIMENT_SQL = GAMES_CTE + """,
r AS (SELECT app_id, name, positive + negative AS n_reviews,
             positive / (positive + negative) * 100 AS positive_pct
      FROM games WHERE positive IS NOT NULL AND negative IS NOT NULL AND positive + negative >= 100)
SELECT CAST(row_number() OVER (ORDER BY positive_pct DESC, n_reviews DESC, app_id) AS INTEGER) AS rank,
       app_id, name, n_reviews, positive_pct
FROM r ORDER BY positive_pct DESC, n_reviews DESC, app_id LIMIT 10"""

PUBLISHER_PRICE_MIX_SQL = GAMES_CTE + """,
banded AS (
  SELECT app_id, publishers,
         CASE WHEN price = 0 THEN 1 WHEN price > 0 AND price < 5 THEN 2 WHEN price >= 5 AND price < 10 THEN 3
              WHEN price >= 10 AND price < 20 THEN 4 WHEN price >= 20 AND price < 40 THEN 5
              WHEN price >= 40 THEN 6 END AS band_no
  FROM games
),
credited AS (SELECT DISTINCT app_id, trim(item, ' \t\n\r') AS publisher, band_no
             FROM banded, unnest(string_split(publishers, ',')) t(item) WHERE band_no IS NOT NULL),
g AS (SELECT publisher, band_no, count(*) AS n_games FROM credited
      WHERE publisher NOT IN ('', 'Unknown') GROUP BY 1, 2)
SELECT publisher, CAST(band_no AS INTEGER) AS band_no,
       ['free', 'under 5', '5-10', '10-20', '20-40', '40+'][band_no] AS band, n_games,
       n_games / sum(n_games) OVER (PARTITION BY publisher) * 100 AS share_pct
FROM g"""

PRICE_VS_REVIEWS_SQL = GAMES_CTE + """,
voted AS (SELECT * FROM games WHERE price IS NOT NULL AND positive IS NOT NULL AND negative IS NOT NULL
          AND positive + negative > 0),
banded AS (
  SELECT CASE WHEN price = 0 THEN 1 WHEN price > 0 AND price < 5 THEN 2 WHEN price >= 5 AND price < 10 THEN 3
              WHEN price >= 10 AND price < 20 THEN 4 WHEN price >= 20 AND price < 40 THEN 5
              WHEN price >= 40 THEN 6 END AS band_no,
         positive / (positive + negative) * 100 AS pct
  FROM voted
),
s AS (SELECT band_no, count(*) AS n, avg(pct) AS m FROM banded GROUP BY 1),
bands AS (SELECT * FROM (VALUES (1, 'free'), (2, 'under 5'), (3, '5-10'), (4, '10-20'), (5, '20-40'), (6, '40+'))
          t(band_no, band))
SELECT CAST(b.band_no AS INTEGER) AS band_no, b.band, CAST(coalesce(s.n, 0) AS BIGINT) AS n_games,
       s.m AS avg_positive_pct
FROM bands b LEFT JOIN s ON s.band_no = b.band_no"""

DEVELOPER_LEADERBOARD_SQL = GAMES_CTE + """,
credited AS (
  SELECT DISTINCT app_id, trim(item, ' \t\n\r') AS developer, owners, positive, negative
  FROM owners, unnest(string_split(developers, ',')) t(item)
  WHERE developers IS NOT NULL
),
kept AS (SELECT * FROM credited WHERE developer <> '' AND developer <> 'Unknown'),
per_dev AS (
  SELECT developer, count(*) AS n_games, coalesce(sum(owners), 0) AS total_owners,
         sum(positive) / nullif(sum(positive + negative), 0) * 100 AS positive_pct
  FROM kept GROUP BY developer
)
SELECT CAST(row_number() OVER (ORDER BY n_games DESC, total_owners DESC, developer) AS INTEGER) AS rank,
       developer, n_games, total_owners, positive_pct
FROM per_dev ORDER BY n_games DESC, total_owners DESC, developer LIMIT 10"""
