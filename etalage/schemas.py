"""Table schemas. Column names are in French to match the data and its existing exports."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Stored table names. BOOKS and VEHICLES are also the source names.
BOOKS = "livres"
VEHICLES = "vehicules"
RUN_LOG = "journal_scraping"

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_FLAG = BooleanType()
_TIME = TimestampType()


def _build_schema(*required: str, **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of ``schemas`` into one schema, preserving their order."""
    return StructType([field for schema in schemas for field in schema])


CRAWL_TARGETS = _build_schema(
    target_id=_WHOLE,
    source=_TEXT,
    url_template=_TEXT,
    nb_pages=_WHOLE,
    avec_fiches=_FLAG,
)

FETCHES = _build_schema(fetch_id=_WHOLE, url=_TEXT, fetched_at=_TIME, html=_TEXT)

FETCH_LOG = concat_schemas(FETCHES, _build_schema(error=_TEXT))

HTTP_RESPONSES = _build_schema(
    answer_id=_WHOLE,
    url=_TEXT,
    status=_WHOLE,
    delay_ms=_WHOLE,
    charset=_TEXT,
    body=BinaryType(),
)

PAGE_AUDIT = _build_schema(
    source=_TEXT, kind=_TEXT, url=_TEXT, error=_TEXT, n_found=_WHOLE, n_stored=_WHOLE
)

WEB_PAGES = _build_schema(page_id=_WHOLE, url=_TEXT, html=_TEXT)

EXPORT_FILES = _build_schema(
    file_path=_TEXT, modified_at=_TIME, file_bytes=BinaryType()
)

RAW_BOOKS = _build_schema(
    row_id=_WHOLE,
    run_id=_WHOLE,
    scraped_at=_TIME,
    page=_WHOLE,
    titre=_TEXT,
    prix=_TEXT,
    disponibilite=_TEXT,
    nb_produits_page=_WHOLE,
    note=_TEXT,
    nb_reviews=_TEXT,
    description=_TEXT,
    type_produit=_TEXT,
    tax=_TEXT,
    url=_TEXT,
)

VEHICLE_CARD = _build_schema(
    titre_annonce=_TEXT,
    region=_TEXT,
    prix=_TEXT,
    kilometrage=_TEXT,
    boite_vitesses=_TEXT,
    carburant=_TEXT,
    date_publication=_TEXT,
)

RAW_VEHICLES = concat_schemas(
    _build_schema(row_id=_WHOLE, run_id=_WHOLE, vendeur=_TEXT, scraped_at=_TIME),
    VEHICLE_CARD,
    _build_schema(page=_WHOLE),
)

CLEAN_BOOKS = _build_schema(
    titre=_TEXT,
    prix=_REAL,
    disponibilite=_TEXT,
    nb_produits_page=_WHOLE,
    note=_WHOLE,
    nb_reviews=_WHOLE,
    description=_TEXT,
    type_produit=_TEXT,
    tax=_REAL,
    url=_TEXT,
    en_stock=_FLAG,
)

CLEAN_VEHICLES = _build_schema(
    marque=_TEXT,
    modele=_TEXT,
    annee=_WHOLE,
    prix=_WHOLE,
    kilometrage=_WHOLE,
    boite_vitesses=_TEXT,
    region=_TEXT,
    carburant=_TEXT,
    date_publication=_TEXT,
    titre_annonce=_TEXT,
    page=_WHOLE,
)

CLEAN_SCHEMAS = {BOOKS: CLEAN_BOOKS, VEHICLES: CLEAN_VEHICLES}

STORED_BOOKS = _build_schema(
    "titre",
    id=_WHOLE,
    titre=_TEXT,
    prix=_REAL,
    disponibilite=_TEXT,
    en_stock=_FLAG,
    nb_produits_page=_WHOLE,
    note=_WHOLE,
    nb_reviews=_WHOLE,
    description=_TEXT,
    type_produit=_TEXT,
    tax=_REAL,
    url=_TEXT,
    collecte_le=_TIME,
)

STORED_VEHICLES = concat_schemas(
    _build_schema(id=_WHOLE), CLEAN_VEHICLES, _build_schema(collecte_le=_TIME)
)

STORED_RUNS = _build_schema(
    id=_WHOLE,
    source=_TEXT,
    nb_pages=_WHOLE,
    nb_lignes=_WHOLE,
    duree_s=_REAL,
    execute_le=_TIME,
)

VEHICLES_BY_TARGET = concat_schemas(STORED_VEHICLES, _build_schema(target_id=_WHOLE))

RUNS_BY_TARGET = concat_schemas(STORED_RUNS, _build_schema(target_id=_WHOLE))

SELLER_STOCK = concat_schemas(
    _build_schema(row_id=_WHOLE, vendeur=_TEXT, run_id=_WHOLE), CLEAN_VEHICLES
)

STORED_PAGES = concat_schemas(
    _build_schema(kind=_TEXT), FETCHES, _build_schema(html_bytes=_WHOLE)
)

FETCH_ATTEMPTS = _build_schema(kind=_TEXT, url=_TEXT, fetch_id=_WHOLE)

TRACKED_VEHICLES = concat_schemas(
    _build_schema(row_id=_WHOLE),
    CLEAN_VEHICLES,
    _build_schema(sightings=_WHOLE, first_seen=_TIME, last_seen=_TIME),
)

LATEST_BOOKS = _build_schema(
    url=_TEXT,
    row_id=_WHOLE,
    scraped_at=_TIME,
    titre=_TEXT,
    prix=_REAL,
    en_stock=_FLAG,
    lowest_price=_REAL,
)

FORM_FIELDS = _build_schema(
    field_name=_TEXT,
    field_no=_WHOLE,
    section_no=_WHOLE,
    kind=_TEXT,
    is_required=_FLAG,
    choices=ArrayType(_TEXT),
    asked_if_field=_TEXT,
    asked_if_value=_TEXT,
)

INTERFACE_QUESTIONS = [f"interface_{number}" for number in range(1, 6)]
FUNCTION_QUESTIONS = [f"fonction_{number}" for number in range(1, 6)]

RESPONSES = _build_schema(
    response_id=_WHOLE,
    submitted_at=_TIME,
    date_evaluation=DateType(),
    nom=_TEXT,
    role=_TEXT,
    autre_profession=_TEXT,
    appareil=_TEXT,
    premiere_utilisation=_TEXT,
    frequence=_TEXT,
    **dict.fromkeys(INTERFACE_QUESTIONS, _TEXT),
    fonctions_testees=ArrayType(_TEXT),
    **dict.fromkeys(FUNCTION_QUESTIONS, _TEXT),
    problemes=_TEXT,
    types_problemes=ArrayType(_TEXT),
    detail_problemes=_TEXT,
    rating=_WHOLE,
    recommandation=_TEXT,
    reutilisation=_TEXT,
    points_forts=_TEXT,
    ameliorations=_TEXT,
    manques=_TEXT,
    commentaires=_TEXT,
)

DAILY_SATISFACTION = _build_schema(
    response_day=DateType(),
    niveau_satisfaction=_TEXT,
    n_responses=_WHOLE,
    mean_rating=_REAL,
)

REPORT_METRICS = _build_schema(panel=_TEXT, item=_TEXT, metric=_TEXT, value=_REAL)
