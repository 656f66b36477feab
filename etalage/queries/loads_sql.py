"""DuckDB reference SQL for the load queries that start from raw rows."""

from etalage.queries.cleaning_sql import AD_COLUMNS, PARSED_BOOKS, kept_ads, kept_books

_MAX_AD_ID = "(SELECT coalesce(max(id), 0) FROM vehicules)"
_STORED_BOOK_COLUMNS = (
    "titre, prix, disponibilite, en_stock, nb_produits_page, note, nb_reviews, description, type_produit, "
    "tax, url"
)

TABLE_REPLACE = f"""
WITH loads AS (
    SELECT 0 AS load_no, id, {AD_COLUMNS} FROM vehicules
    UNION ALL
    SELECT
        if(boite_vitesses = 'Manuelle', 1, 2) AS load_no,
        {_MAX_AD_ID} + row_number() OVER (ORDER BY load_no, row_id),
        {AD_COLUMNS}
    FROM ({kept_ads()})
)
SELECT id, {AD_COLUMNS} FROM loads QUALIFY load_no = max(load_no) OVER ()
"""

TABLE_APPEND = f"""
SELECT id, {AD_COLUMNS} FROM vehicules
UNION ALL
SELECT {_MAX_AD_ID} + row_number() OVER (ORDER BY run_id, row_id), {AD_COLUMNS} FROM ({kept_ads("run_id")})
"""

INSERT_NEW_VEHICLES = f"""
SELECT {_MAX_AD_ID} + row_number() OVER (ORDER BY row_id) AS id, {AD_COLUMNS}
FROM ({kept_ads()}) AS incoming
ANTI JOIN vehicules AS held
    ON held.titre_annonce IS NOT DISTINCT FROM incoming.titre_annonce
    AND held.prix IS NOT DISTINCT FROM incoming.prix
    AND held.kilometrage IS NOT DISTINCT FROM incoming.kilometrage
"""

LOAD_TIMESTAMP = f"""
SELECT
    row_number() OVER (ORDER BY row_id) AS id, titre,
    (SELECT date_trunc('second', max(scraped_at)) FROM raw_books WHERE titre IS NOT NULL) AS collecte_le
FROM ({kept_books()}) WHERE titre IS NOT NULL
"""

SURROGATE_IDS = f"SELECT row_id, {_MAX_AD_ID} + row_number() OVER (ORDER BY row_id) AS id FROM ({kept_ads()})"

PROJECT_TO_TABLE = f"""
SELECT NULL::BIGINT AS id, {_STORED_BOOK_COLUMNS}, NULL::TIMESTAMPTZ AS collecte_le
FROM ({kept_books()}) WHERE titre IS NOT NULL
"""

VALIDATED_BOOK_LOADS = f"""
WITH runs AS (
    SELECT
        run_id, count(*) AS clean_rows, count(*) - count(titre) AS null_titles, null_titles = 0 AS accepted,
        if(accepted, clean_rows, 0) AS rows_written
    FROM ({kept_books("run_id")}) GROUP BY run_id
), ended AS (
    SELECT *, if(accepted, sum(rows_written) OVER (ORDER BY run_id), NULL)::BIGINT AS last_id FROM runs
)
SELECT run_id, clean_rows, null_titles, accepted, rows_written, last_id - rows_written + 1 AS first_id, last_id
FROM ended
"""

UPSERT_BOOKS = f"""
WITH incoming AS (
    SELECT row_id, {_STORED_BOOK_COLUMNS}, [titre, url] AS book
    FROM ({PARSED_BOOKS})
    WHERE titre IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY titre, url)
), held AS (
    SELECT *, [titre, url] AS book FROM livres
)
SELECT id, 'kept' AS outcome, {_STORED_BOOK_COLUMNS} FROM held ANTI JOIN incoming USING (book)
UNION ALL
SELECT id, 'updated', {_STORED_BOOK_COLUMNS} FROM incoming JOIN (SELECT id, book FROM held) USING (book)
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM livres) + row_number() OVER (ORDER BY row_id), 'inserted',
    {_STORED_BOOK_COLUMNS}
FROM incoming ANTI JOIN held USING (book)
"""

REPLACE_BY_SELLER = f"""
SELECT row_id, vendeur, run_id, {AD_COLUMNS}
FROM ({kept_ads("vendeur, run_id")})
QUALIFY run_id = max(run_id) OVER (PARTITION BY vendeur)
"""
