"""DuckDB reference SQL for the CSV export query."""

CSV_EXPORT = """
SELECT
    nullif(titre, '') AS titre,
    nullif(prix, 'NaN'::DOUBLE) AS prix,
    nullif(disponibilite, '') AS disponibilite,
    nb_produits_page, note, nb_reviews,
    nullif(description, '') AS description,
    nullif(type_produit, '') AS type_produit,
    nullif(tax, 'NaN'::DOUBLE) AS tax,
    nullif(url, '') AS url,
    en_stock
FROM livres
"""
