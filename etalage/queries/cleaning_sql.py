"""DuckDB reference SQL for the cleaning queries."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"

BOOK_COLUMNS = "titre, prix, disponibilite, nb_produits_page, note, nb_reviews, description, type_produit, tax, url, en_stock"
AD_COLUMNS = "marque, modele, annee, prix, kilometrage, boite_vitesses, region, carburant, date_publication, titre_annonce, page"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _collapse_whitespace_sql(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def _parse_digits_sql(expr: str) -> str:
    return f"try_cast(regexp_replace({expr}, '[^0-9]', '', 'g') AS BIGINT)"


def _parse_amount_sql(expr: str) -> str:
    return f"try_cast(regexp_replace({expr}, '[^0-9.]', '', 'g') AS DOUBLE)"


PARSED_BOOKS = f"""
SELECT DISTINCT
    row_id, run_id, scraped_at, url, nb_produits_page,
    {_strip_sql("titre")} AS titre,
    {_strip_sql("type_produit")} AS type_produit,
    {_parse_amount_sql("prix")} AS prix,
    {_parse_amount_sql("tax")} AS tax,
    {_parse_digits_sql("nb_reviews")} AS nb_reviews,
    list_position(['One', 'Two', 'Three', 'Four', 'Five'], note)::BIGINT AS note,
    nullif(nullif({_collapse_whitespace_sql("description")}, ''), 'nan') AS description,
    coalesce(contains(lower(disponibilite), 'in stock'), false) AS en_stock,
    if(en_stock, 'En stock', 'Rupture de stock') AS disponibilite
FROM raw_books
"""

PARSED_ADS = rf"""
WITH titled AS (
    SELECT DISTINCT *, nullif({_collapse_whitespace_sql("titre_annonce")}, '') AS title FROM raw_vehicles
), dated AS (
    SELECT *, if(regexp_matches(title, '^(19|20)[0-9][0-9]($|[^\pL\pN_])'), title[:4], NULL)::BIGINT AS annee
    FROM titled
), named AS (
    SELECT *, if(annee IS NULL, title, trim(title[5:], ' ')) AS name FROM dated
), two_word_makes(make) AS (
    VALUES ('Alfa Romeo'), ('Aston Martin'), ('Great Wall'), ('Land Rover'), ('Mercedes Benz'),
        ('Mercedes-Benz'), ('Range Rover'), ('Rolls Royce')
)
SELECT
    row_id, run_id, vendeur, scraped_at, titre_annonce, title, date_publication, page, annee,
    coalesce(make, string_split(name, ' ')[1]) AS marque,
    nullif(trim(name[length(marque) + 1:], ' '), '') AS modele,
    nullif({_parse_digits_sql("prix")}, 0) AS prix,
    {_parse_digits_sql("kilometrage")} AS kilometrage,
    CASE lower({_strip_sql("boite_vitesses")})
        WHEN 'manuelle' THEN 'Manuelle'
        WHEN 'automatique' THEN 'Automatique'
        WHEN 'semi-automatique' THEN 'Semi-automatique'
        ELSE 'Non renseignée'
    END AS boite_vitesses,
    nullif(nullif({_strip_sql("region")}, ''), 'nan') AS region,
    {_strip_sql("regexp_extract_all(carburant, '[(]([^)]+)[)]', 1)[1]")} AS carburant
FROM named LEFT JOIN two_word_makes ON starts_with(lower(name), lower(make))
"""

PLAUSIBLE_ADS = (
    f"FROM ({PARSED_ADS}) WHERE annee IS NULL OR annee BETWEEN 1950 AND 2030"
)


def kept_ads(per: str = "true") -> str:
    """Build SQL for the cleaned ads, deduplicated within each partition of the expression ``per``."""
    first_row_id = (
        f"min(row_id) OVER (PARTITION BY {per}, titre_annonce, prix, kilometrage)"
    )
    return f"FROM ({PLAUSIBLE_ADS}) QUALIFY row_id = {first_row_id}"


def kept_books(per: str = "true") -> str:
    """Build SQL for the cleaned books, deduplicated within each partition of the expression ``per``."""
    return f"FROM ({PARSED_BOOKS}) QUALIFY row_id = min(row_id) OVER (PARTITION BY {per}, titre, url)"


CLEAN_BOOKS = f"SELECT row_id, {BOOK_COLUMNS} FROM ({kept_books()})"

CLEAN_VEHICLES = f"SELECT row_id, {AD_COLUMNS} FROM ({kept_ads()})"

CLEANING_AUDIT = f"""
WITH judged AS (
    SELECT *,
        coalesce(annee NOT BETWEEN 1950 AND 2030, false) AS bad_year,
        NOT bad_year AND row_id = min(row_id) OVER (PARTITION BY titre_annonce, prix, kilometrage) AS kept
    FROM ({PARSED_ADS})
)
SELECT
    vendeur, n_delivered, n_delivered - count(*) AS n_repeated,
    count(*) FILTER (bad_year) AS n_bad_year,
    count(*) FILTER (NOT bad_year AND NOT kept) AS n_duplicate,
    count(*) FILTER (kept) AS n_kept,
    count(*) FILTER (kept AND prix IS NULL) AS no_price,
    count(*) FILTER (kept AND kilometrage IS NULL) AS no_mileage,
    count(*) FILTER (kept AND annee IS NULL) AS no_year,
    count(*) FILTER (kept AND region IS NULL) AS no_region,
    count(*) FILTER (kept AND boite_vitesses = 'Non renseignée') AS no_gearbox
FROM judged JOIN (SELECT vendeur, count(*) AS n_delivered FROM raw_vehicles GROUP BY ALL) USING (vendeur)
GROUP BY vendeur, n_delivered
"""

SPLIT_TITLE = f"SELECT row_id, annee, marque, modele FROM ({PARSED_ADS})"

DEDUPE_BOOKS = f"""
SELECT min(row_id) AS row_id, {_strip_sql("titre")} AS titre, url, count(*) AS n_delivered
FROM raw_books GROUP BY 2, 3
"""

DEDUPE_VEHICLES = f"""
SELECT min(row_id) AS row_id, titre_annonce, prix, kilometrage, count(*) AS n_delivered
FROM ({PLAUSIBLE_ADS}) JOIN (SELECT row_id FROM raw_vehicles) USING (row_id) GROUP BY ALL
"""

VALID_YEAR_FILTER = f"SELECT row_id, annee FROM ({PLAUSIBLE_ADS})"

PARSE_AMOUNT = f"SELECT row_id, prix, tax FROM ({PARSED_BOOKS})"

PARSE_DIGITS = f"""
SELECT DISTINCT row_id, {_parse_digits_sql("prix")} AS prix, {_parse_digits_sql("kilometrage")} AS kilometrage FROM raw_vehicles
"""

ZERO_PRICE_TO_NULL = f"SELECT row_id, prix FROM ({PARSED_ADS})"

COERCE_NUMERIC = f"""
SELECT DISTINCT
    row_id,
    try_cast(regexp_extract({_strip_sql("prix")}, '^£*([-+0-9.eE]+)$', 1) AS DOUBLE) AS prix,
    try_cast(regexp_extract({_strip_sql("nb_reviews")}, '^[-+0-9.eE]+$') AS DOUBLE) AS nb_reviews
FROM raw_books
"""

STRIP_TEXT = f"SELECT row_id, titre, type_produit FROM ({PARSED_BOOKS})"

COLLAPSE_WHITESPACE = f"SELECT DISTINCT row_id, {_collapse_whitespace_sql('description')} AS description FROM raw_books"

BLANK_TO_NULL = f"SELECT row_id, region FROM ({PARSED_ADS})"

STOCK_STATUS = f"SELECT row_id, en_stock, disponibilite FROM ({PARSED_BOOKS})"

RATING_VALUE = f"SELECT row_id, note FROM ({PARSED_BOOKS})"

FUEL_TYPE = f"SELECT row_id, carburant FROM ({PARSED_ADS})"

GEARBOX_LABEL = f"SELECT row_id, boite_vitesses FROM ({PARSED_ADS})"
