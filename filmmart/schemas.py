"""Input table schemas and warehouse constants."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()

HTTP_OK = 200
HTTP_THROTTLED = 429

# Maximum length, in characters, of each text column in the fact table.
TEXT_LIMITS = {
    "title": 500,
    "original_language": 10,
    "status": 50,
    "director": 200,
    "genre_ids": 200,
}

# VARCHAR lengths of the text columns that the warehouse derives or looks up.
DERIVED_TEXT_SIZES = {
    "genre_name": 100,
    "decade": 10,
    "budget_category": 20,
    "rating_category": 20,
}

# The listing service's genre codes, used as a fallback when a load has no genre table.
STANDARD_GENRES = {
    12: "Adventure",
    14: "Fantasy",
    16: "Animation",
    18: "Drama",
    27: "Horror",
    28: "Action",
    35: "Comedy",
    36: "History",
    37: "Western",
    53: "Thriller",
    80: "Crime",
    99: "Documentary",
    878: "Science Fiction",
    9648: "Mystery",
    10402: "Music",
    10749: "Romance",
    10751: "Family",
    10752: "War",
    10770: "TV Movie",
}


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_schema(table: str, *column_names: str) -> StructType:
    """Project an input table's schema onto the given columns."""
    return StructType([TABLE_SCHEMAS[table][name] for name in column_names])


_LISTING_FIELDS = {
    "id": BIGINT,
    "title": TEXT,
    "original_language": TEXT,
    "overview": TEXT,
    "popularity": DOUBLE,
    "vote_average": DOUBLE,
    "vote_count": INT,
    "release_date": TEXT,
}
_DETAIL_FIELDS = {
    "runtime": INT,
    "budget": BIGINT,
    "revenue": BIGINT,
    "status": TEXT,
    "tagline": TEXT,
}
_RESPONSE_FIELDS = {
    "lookup_id": BIGINT,
    "id": BIGINT,
    "fetched_at": TIMESTAMP,
    "http_status": INT,
}

LISTED_MOVIE_SCHEMA = struct_of(**_LISTING_FIELDS, genre_ids=ArrayType(INT))
MOVIE_DETAILS_SCHEMA = struct_of(**_DETAIL_FIELDS)
FLAT_MOVIE_SCHEMA = struct_of(
    **_LISTING_FIELDS, genre_ids=TEXT, **_DETAIL_FIELDS, director=TEXT
)

# Movie columns other than the id, shared by crawled rows and stored movies.
MOVIE_ATTRIBUTES = FLAT_MOVIE_SCHEMA.names[1:]

TABLE_SCHEMAS = {
    "listing_pages": struct_of(
        crawl_id=BIGINT,
        page=INT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        results=ArrayType(LISTED_MOVIE_SCHEMA),
    ),
    "detail_responses": struct_of(**_RESPONSE_FIELDS, body=TEXT),
    "credit_responses": struct_of(
        **_RESPONSE_FIELDS, crew=ArrayType(struct_of(name=TEXT, job=TEXT))
    ),
    "raw_movies": StructType(
        [
            StructField("ingest_seq", BIGINT),
            *FLAT_MOVIE_SCHEMA,
            StructField("fetched_at", TIMESTAMP),
        ]
    ),
    "csv_records": struct_of(record_id=BIGINT, file_name=TEXT, csv_text=TEXT),
    "movies": struct_of(
        movie_id=BIGINT,
        title=TEXT,
        original_language=TEXT,
        overview=TEXT,
        popularity=DOUBLE,
        vote_average=DOUBLE,
        vote_count=INT,
        **_DETAIL_FIELDS,
        director=TEXT,
        genre_ids=TEXT,
        date_id=BIGINT,
        release_date=DATE,
    ),
    "release_dates": struct_of(date_id=BIGINT, full_date=DATE),
    "genres": struct_of(genre_id=BIGINT, genre_name=TEXT),
    "planned_movies": struct_of(
        plan_id=BIGINT,
        title=TEXT,
        popularity=DOUBLE,
        runtime=INT,
        budget=BIGINT,
        vote_count=INT,
        release_year=INT,
        original_language=TEXT,
        budget_category=TEXT,
    ),
    "director_credits": struct_of(
        credit_id=BIGINT,
        movie_id=BIGINT,
        credited_name=TEXT,
        crew_names=ArrayType(TEXT),
    ),
    "saved_slices": struct_of(
        slice_id=BIGINT,
        year_from=INT,
        year_to=INT,
        original_language=TEXT,
        budget_category=TEXT,
        any_genres=ArrayType(INT),
    ),
}
