"""DuckDB reference SQL for the market queries that return exact results."""

from etalage.queries.cleaning_sql import PARSED_ADS, PARSED_BOOKS, kept_ads

_MONTH = "date_trunc('month', make_timestamp(epoch_us(scraped_at)))::DATE"

BOOK_PRICE_HISTORY = f"""
WITH flagged AS (
    SELECT *,
        lag((prix, en_stock)) OVER (PARTITION BY url ORDER BY scraped_at, row_id)
            IS DISTINCT FROM (prix, en_stock) AS changed
    FROM ({PARSED_BOOKS}) WHERE url <> ''
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY url ORDER BY scraped_at, row_id) AS version_no
    FROM flagged
)
SELECT
    url, version_no, prix, en_stock, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY url ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered GROUP BY url, version_no, prix, en_stock
"""

SELLER_RUN_CHANGES = f"""
WITH ads AS (
    SELECT vendeur, run_id, to_json((titre_annonce, kilometrage))::VARCHAR AS ad, prix
    FROM ({PARSED_ADS})
    QUALIFY row_id = min(row_id) OVER (PARTITION BY vendeur, run_id, titre_annonce, kilometrage)
), runs AS (
    SELECT vendeur, run_id, lag(run_id) OVER (PARTITION BY vendeur ORDER BY run_id) AS previous_run_id
    FROM ads GROUP BY vendeur, run_id
), earlier AS (
    SELECT runs.vendeur, runs.run_id, ad, prix AS old_price
    FROM runs JOIN ads ON ads.vendeur = runs.vendeur AND ads.run_id = previous_run_id
), fates AS (
    SELECT vendeur, run_id,
        CASE
            WHEN earlier.ad IS NULL THEN 'added' WHEN ads.ad IS NULL THEN 'removed'
            WHEN prix < old_price THEN 'cheaper' WHEN prix > old_price THEN 'dearer' ELSE 'unchanged'
        END AS fate
    FROM ads FULL JOIN earlier USING (vendeur, run_id, ad)
)
SELECT
    vendeur, run_id, previous_run_id,
    count(*) FILTER (fate <> 'removed') AS n_ads,
    count(*) FILTER (fate = 'added') AS added,
    count(*) FILTER (fate = 'removed') AS removed,
    count(*) FILTER (fate = 'cheaper') AS cheaper,
    count(*) FILTER (fate = 'dearer') AS dearer,
    count(*) FILTER (fate = 'unchanged') AS unchanged
FROM fates JOIN runs USING (vendeur, run_id) GROUP BY ALL
"""

MONTHLY_MAKE_PRICES = f"""
WITH months AS (
    SELECT marque, {_MONTH} AS month_start, count(*) AS n_ads, median(prix::DOUBLE) AS median_price
    FROM ({kept_ads(_MONTH)}) WHERE marque IS NOT NULL AND prix IS NOT NULL GROUP BY ALL
)
SELECT months.*, months.median_price / earlier.median_price AS price_ratio
FROM months
LEFT JOIN months AS earlier
    ON earlier.marque = months.marque AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
"""

RELISTING_CLUSTERS = f"""
WITH RECURSIVE offers AS (
    SELECT min(row_id) AS offer_id, vendeur, lower(title) AS folded, prix, kilometrage
    FROM ({PARSED_ADS}) WHERE title IS NOT NULL GROUP BY ALL
), anchors AS (
    SELECT offer_id AS one, min(offer_id) OVER (PARTITION BY vendeur, folded, prix) AS other
    FROM offers WHERE prix IS NOT NULL
    UNION
    SELECT offer_id, min(offer_id) OVER (PARTITION BY vendeur, folded, kilometrage)
    FROM offers WHERE kilometrage IS NOT NULL
), links AS (
    FROM anchors UNION SELECT other, one FROM anchors
), reached(origin, offer_id) AS (
    SELECT offer_id, offer_id FROM offers
    UNION
    SELECT origin, other FROM reached JOIN links ON one = offer_id WHERE other > origin
)
SELECT
    offer_id, vendeur, prix, kilometrage, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_offers
FROM offers JOIN reached USING (offer_id) GROUP BY offer_id, vendeur, prix, kilometrage
"""

TIME_ON_MARKET = f"""
WITH sightings AS (
    SELECT *, make_timestamp(epoch_us(scraped_at))::DATE AS day,
        min(row_id) OVER (PARTITION BY vendeur, lower(title), prix, kilometrage) AS offer_id,
        max(run_id) OVER (PARTITION BY vendeur) AS last_visit
    FROM ({PARSED_ADS})
), cars AS (
    SELECT lower(arg_min(marque, row_id)) AS make_name, max(day) - min(day) AS days_listed,
        max(run_id) < max(last_visit) AS is_gone
    FROM sightings JOIN ({RELISTING_CLUSTERS}) USING (offer_id) GROUP BY cluster_id
), counts AS (
    SELECT make_name, days_listed,
        (sum(count(*)) OVER (PARTITION BY make_name ORDER BY days_listed DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (is_gone) AS n_gone, count(*) FILTER (NOT is_gone) AS n_open
    FROM cars GROUP BY make_name, days_listed
)
SELECT *, product(1 - n_gone / n_at_risk) OVER (PARTITION BY make_name ORDER BY days_listed) AS still_listed FROM counts
"""

PRICE_VS_COMPARABLES = """
SELECT
    id, prix,
    count(*) OVER comparables AS n_comparables,
    median(prix::DOUBLE) OVER comparables AS median_price,
    prix / median_price AS price_ratio,
    rank() OVER (comparables ORDER BY prix) - 1 AS n_cheaper
FROM vehicules
WHERE marque IS NOT NULL AND modele IS NOT NULL AND annee IS NOT NULL AND prix > 0
WINDOW comparables AS (PARTITION BY marque, modele, annee)
QUALIFY n_comparables >= 5
"""

TRIMMED_PRICE_RANGE = """
WITH RECURSIVE passes AS (
    SELECT marque, count(*) AS n_ads, 0::BIGINT AS pass_no, list(prix) AS prices
    FROM vehicules WHERE marque IS NOT NULL AND prix IS NOT NULL GROUP BY marque
    UNION ALL
    SELECT marque, n_ads, pass_no + 1, kept
    FROM (
        SELECT *, [p FOR p IN prices IF p BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS kept
        FROM (
            SELECT *,
                list_aggregate(prices::DOUBLE[], 'quantile_cont', 0.25) AS q1,
                list_aggregate(prices::DOUBLE[], 'quantile_cont', 0.75) AS q3
            FROM passes
        )
    )
    WHERE len(kept) < len(prices)
)
SELECT
    marque, n_ads, len(prices) AS n_kept, pass_no AS rounds,
    list_min(prices) AS min_price, list_median(prices::DOUBLE[]) AS median_price, list_max(prices) AS max_price
FROM passes QUALIFY pass_no = max(pass_no) OVER (PARTITION BY marque)
"""
