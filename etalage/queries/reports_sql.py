"""DuckDB reference SQL for the exact (non-approximate) report queries."""


def _top_ten_sql(table: str, column: str, count_alias: str, condition: str) -> str:
    return f"""
    SELECT {column}, count(*) AS {count_alias}, row_number() OVER (ORDER BY count(*) DESC, {column}) AS place
    FROM {table} WHERE {condition} GROUP BY {column} QUALIFY place <= 10
    """


def _histogram_sql(values_query: str, count_alias: str) -> str:
    return f"""
    WITH bounds AS (
        SELECT
            min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi,
            (hi - lo) / 30 AS width
        FROM ({values_query}) HAVING count(*) > 0
    ), counts AS (
        SELECT least(30, floor((v - lo) * 30 / (hi - lo)) + 1)::BIGINT AS bin, count(*) AS n
        FROM ({values_query}), bounds GROUP BY ALL
    )
    SELECT bin, lo + (bin - 1) * width AS bin_low, lo + bin * width AS bin_high, coalesce(n, 0) AS {count_alias}
    FROM (SELECT *, unnest(range(1, 31)) AS bin FROM bounds) LEFT JOIN counts USING (bin)
    """


def _density_sql(values_query: str) -> str:
    return f"""
    WITH shape AS (
        SELECT min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
        FROM ({values_query}) HAVING lo < hi
    ), heights AS (
        SELECT point_no, x, sum(exp(-pow((x - v) / h, 2) / 2) * (hi - lo) / 30 / (h * sqrt(2 * pi()))) AS height
        FROM (
            SELECT *, lo + (point_no - 1) * (hi - lo) / 199 AS x
            FROM (SELECT *, unnest(range(1, 201)) AS point_no FROM shape)
        ), ({values_query})
        GROUP BY ALL
    )
    SELECT point_no, x, if(height < 1e-9, 0, height) AS height FROM heights
    """


def _report_sql(
    table: str, filter_query: str, panels: dict[str, tuple[str, str, str]]
) -> str:
    """Build a report's metrics query. ``panels`` maps each panel name to its query, key and metric columns."""
    metrics_query = "\nUNION ALL\n".join(f"""
        SELECT '{name}', {key}::VARCHAR, unnest({metrics.split(", ")}), unnest([{metrics}]::DOUBLE[])
        FROM (WITH {table} AS (FROM selected) FROM ({query}))
        WHERE EXISTS (FROM {table})
        """ for name, (query, key, metrics) in panels.items())
    return f"""
    WITH selected AS ({filter_query})
    SELECT 'facet_values' AS panel, facet_value AS item, 'place' AS metric, place::DOUBLE AS value
    FROM ({FACET_VALUES}) WHERE source = '{table}'
    UNION ALL
    {metrics_query}
    """


_PRICES = "SELECT prix AS v FROM livres WHERE isfinite(prix)"
_MILEAGES = "SELECT kilometrage::DOUBLE AS v FROM vehicules WHERE kilometrage BETWEEN 0 AND 600000"

_BOOKS_WITH_IQR_FENCES = """
SELECT *,
    q1 - 1.5 * (q3 - q1) AS low_fence,
    q3 + 1.5 * (q3 - q1) AS high_fence,
    CASE WHEN prix < low_fence - 1e-9 THEN 'low' WHEN prix > high_fence + 1e-9 THEN 'high' END AS side
FROM livres JOIN (
    SELECT
        note, quantile_cont(prix, 0.25) AS q1, quantile_cont(prix, 0.5) AS median_price,
        quantile_cont(prix, 0.75) AS q3
    FROM livres WHERE isfinite(prix) GROUP BY note
) USING (note)
WHERE isfinite(prix)
"""

_AD_KPI_AGGREGATES = """
count(*) AS n_ads, median(prix::DOUBLE) AS median_price, median(kilometrage::DOUBLE) AS median_mileage,
count(DISTINCT marque) AS n_makes
"""

FACET_VALUES = """
SELECT *, row_number() OVER (PARTITION BY source ORDER BY facet_value) AS place
FROM (
    SELECT 'livres' AS source, type_produit AS facet_value FROM livres
    UNION SELECT 'vehicules', marque FROM vehicules
)
WHERE facet_value <> ''
"""

FACET_FILTER = "SELECT * FROM vehicules WHERE marque IN ('Varello', 'Émeraut', 'Land Rover', 'Mercedes-Benz')"

TABLE_SCAN = """
SELECT 0::BIGINT AS row_limit, * FROM livres UNION ALL (SELECT 100, * FROM livres ORDER BY id LIMIT 100)
"""

TABLE_SHAPE = "\nUNION ALL\n".join(f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE {name})) AS n_columns
    FROM {name}
    """ for name in ("livres", "vehicules", "journal_scraping"))

RECENT_RUNS = """
SELECT row_number() OVER (ORDER BY id DESC) AS place, * EXCLUDE (id) FROM journal_scraping QUALIFY place <= 10
"""

RUN_LOG_DAILY = """
WITH runs AS (
    SELECT *, nb_lignes IS NOT NULL AND isfinite(duree_s) AND duree_s > 0 AS timed FROM journal_scraping
), days AS (
    SELECT
        coalesce(source, 'unknown') AS source, make_timestamp(epoch_us(execute_le))::DATE AS run_day,
        count(*) AS n_runs,
        count(*) FILTER (nb_lignes = 0) AS empty_runs,
        coalesce(sum(nb_lignes), 0)::BIGINT AS rows_written,
        sum(nb_lignes) FILTER (timed) / sum(duree_s) FILTER (timed) AS rows_per_second
    FROM runs GROUP BY 1, 2
)
SELECT *,
    (sum(rows_written) OVER (PARTITION BY source ORDER BY run_day RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT
        AS rows_7_days
FROM days
"""

BOOK_KPIS = """
SELECT
    count(*) AS n_books,
    avg(prix) FILTER (isfinite(prix)) AS mean_price,
    avg(note) AS mean_rating,
    count(*) FILTER (en_stock) AS n_in_stock,
    coalesce(format('£{:.2f}', mean_price), '—') AS price_label,
    coalesce(format('{:.2f}', mean_rating), '—') AS rating_label
FROM livres
"""

RATING_COUNTS = (
    "SELECT note, count(*) AS n_books FROM livres WHERE note IS NOT NULL GROUP BY note"
)

TOP_CATEGORIES = _top_ten_sql("livres", "type_produit", "n_books", "type_produit <> ''")

PRICE_HISTOGRAM = _histogram_sql(_PRICES, "n_books")

PRICE_DENSITY = _density_sql(_PRICES)

PRICE_BOX_BY_RATING = f"""
SELECT
    note, count(*) AS n_books, q1, median_price, q3,
    least(q1, min(prix) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(prix) FILTER (side IS NULL)) AS whisker_high,
    count(side) AS n_outliers
FROM ({_BOOKS_WITH_IQR_FENCES}) GROUP BY note, q1, median_price, q3
"""

PRICE_BOX_OUTLIERS = f"""
SELECT id, titre, note, prix, side, if(side = 'low', low_fence, high_fence) AS fence
FROM ({_BOOKS_WITH_IQR_FENCES}) WHERE side IS NOT NULL
"""

VEHICLE_KPIS = f"""
SELECT
    {_AD_KPI_AGGREGATES},
    coalesce(replace(format('{{:,}} FCFA', round_even(median_price, 0)::HUGEINT), ',', ' '), '—') AS price_label,
    coalesce(replace(format('{{:,}} km', round_even(median_mileage, 0)::HUGEINT), ',', ' '), '—')
        AS mileage_label
FROM vehicules
"""

VEHICLE_KPIS_BY_FACET = f"""
SELECT
    ['make_region', 'make', 'region', 'all'][grouping(marque, region) + 1] AS grain, marque, region,
    {_AD_KPI_AGGREGATES}
FROM vehicules GROUP BY CUBE (marque, region) HAVING count(*) > 0
"""

TOP_MAKES = _top_ten_sql("vehicules", "marque", "n_ads", "marque IS NOT NULL")

TOP_REGIONS = _top_ten_sql("vehicules", "region", "n_ads", "region IS NOT NULL")

TOP_GROUP_SEMI_JOIN = f"""
SELECT id, marque, prix
FROM vehicules
SEMI JOIN ({_top_ten_sql("vehicules", "marque", "n_ads", "marque IS NOT NULL AND prix IS NOT NULL")}) USING (marque)
WHERE prix IS NOT NULL
"""

MEDIAN_PRICE_TOP_MAKES = f"""
SELECT
    marque, count(*) AS n_ads, median(prix::DOUBLE) / 1e6 AS median_price_millions,
    row_number() OVER (ORDER BY median_price_millions DESC, marque) AS place
FROM ({TOP_GROUP_SEMI_JOIN}) GROUP BY marque
"""

PRICE_YEAR_POINTS = """
SELECT id, annee, prix, boite_vitesses FROM vehicules WHERE annee IS NOT NULL AND prix IS NOT NULL
"""

GEARBOX_SHARE = """
SELECT *, (2000 * n_ads + sum(n_ads) OVER ()) // (2 * sum(n_ads) OVER ()) / 10 AS share_percent
FROM (
    SELECT coalesce(boite_vitesses, 'Non renseignée') AS boite_vitesses, count(*) AS n_ads
    FROM vehicules GROUP BY 1
)
"""

MILEAGE_RANGE_FILTER = (
    "SELECT id, kilometrage FROM vehicules WHERE kilometrage BETWEEN 0 AND 600000"
)

MILEAGE_HISTOGRAM = _histogram_sql(_MILEAGES, "n_ads")

MILEAGE_DENSITY = _density_sql(_MILEAGES)

DENSITY_CURVE = f"""
SELECT 'livres' AS source, * FROM ({PRICE_DENSITY}) UNION ALL SELECT 'vehicules', * FROM ({MILEAGE_DENSITY})
"""

KPI_LABELS = f"""
SELECT 'livres' AS source, kpi, label FROM ({BOOK_KPIS}) UNPIVOT (label FOR kpi IN (price_label, rating_label))
UNION ALL
SELECT 'vehicules', kpi, label FROM ({VEHICLE_KPIS}) UNPIVOT (label FOR kpi IN (price_label, mileage_label))
"""

BOOK_REPORT = _report_sql(
    "livres",
    "FROM livres WHERE type_produit IN ('Harbour Tales', 'Café Tales', 'Lantern Lore')",
    {
        "book_kpis": (BOOK_KPIS, "''", "n_books, mean_price, mean_rating, n_in_stock"),
        "rating_counts": (RATING_COUNTS, "note", "n_books"),
        "top_categories": (TOP_CATEGORIES, "type_produit", "n_books, place"),
        "price_histogram": (PRICE_HISTOGRAM, "bin", "bin_low, bin_high, n_books"),
        "price_density": (PRICE_DENSITY, "point_no", "x, height"),
        "price_box_by_rating": (
            PRICE_BOX_BY_RATING,
            "note",
            "n_books, q1, median_price, q3, whisker_low, whisker_high, n_outliers",
        ),
    },
)

VEHICLE_REPORT = _report_sql(
    "vehicules",
    FACET_FILTER,
    {
        "vehicle_kpis": (
            VEHICLE_KPIS,
            "''",
            "n_ads, median_price, median_mileage, n_makes",
        ),
        "top_makes": (TOP_MAKES, "marque", "n_ads, place"),
        "median_price_top_makes": (
            MEDIAN_PRICE_TOP_MAKES,
            "marque",
            "n_ads, median_price_millions, place",
        ),
        "gearbox_share": (GEARBOX_SHARE, "boite_vitesses", "n_ads, share_percent"),
        "mileage_histogram": (MILEAGE_HISTOGRAM, "bin", "bin_low, bin_high, n_ads"),
        "mileage_density": (MILEAGE_DENSITY, "point_no", "x, height"),
        "top_regions": (TOP_REGIONS, "region", "n_ads, place"),
    },
)
