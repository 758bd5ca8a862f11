"""Schemas and column lists of the movie catalogue data.

The raw record is the catalogue API's movie reply with credits appended: 27
nullable top-level fields, two of them nested three levels deep.  Landed
records carry a 28th field, ``fetched_at``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_B = T.BooleanType()


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


COLLECTION = _fields(("id", _L), ("name", _S), ("poster_path", _S), ("backdrop_path", _S))
GENRE = _fields(("id", _I), ("name", _S))
COMPANY = _fields(("id", _I), ("logo_path", _S), ("name", _S), ("origin_country", _S))
COUNTRY = _fields(("iso_3166_1", _S), ("name", _S))
LANGUAGE = _fields(("english_name", _S), ("iso_639_1", _S), ("name", _S))
_PERSON = (
    ("adult", _B), ("gender", _I), ("id", _L), ("known_for_department", _S),
    ("name", _S), ("original_name", _S), ("popularity", _D), ("profile_path", _S),
)
CAST_MEMBER = _fields(*_PERSON, ("cast_id", _I), ("character", _S), ("credit_id", _S), ("order", _I))
CREW_MEMBER = _fields(*_PERSON, ("credit_id", _S), ("department", _S), ("job", _S))
CREDITS = _fields(("cast", T.ArrayType(CAST_MEMBER)), ("crew", T.ArrayType(CREW_MEMBER)))

#: The 27-field movie record as the catalogue API returns it, in its order.
MOVIE_RECORD = _fields(
    ("adult", _B),
    ("backdrop_path", _S),
    ("belongs_to_collection", COLLECTION),
    ("budget", _L),
    ("genres", T.ArrayType(GENRE)),
    ("homepage", _S),
    ("id", _L),
    ("imdb_id", _S),
    ("origin_country", T.ArrayType(_S)),
    ("original_language", _S),
    ("original_title", _S),
    ("overview", _S),
    ("popularity", _D),
    ("poster_path", _S),
    ("production_companies", T.ArrayType(COMPANY)),
    ("production_countries", T.ArrayType(COUNTRY)),
    ("release_date", _S),
    ("revenue", _L),
    ("runtime", _I),
    ("spoken_languages", T.ArrayType(LANGUAGE)),
    ("status", _S),
    ("tagline", _S),
    ("title", _S),
    ("video", _B),
    ("vote_average", _D),
    ("vote_count", _L),
    ("credits", CREDITS),
)

#: A landed record: the API record plus the time it was fetched.
LANDED_RECORD = T.StructType(MOVIE_RECORD.fields + [T.StructField("fetched_at", T.TimestampNTZType(), True)])

#: Fields of the API record the analysis never uses (the last three only
#: appear in error replies).
UNUSED_FIELDS = (
    "adult", "imdb_id", "original_title", "video", "homepage",
    "success", "status_code", "status_message",
)

#: Published column order of the clean table: this list comes first, other
#: columns follow in their earlier order.
CLEAN_ORDER = (
    "id", "title", "tagline", "release_date", "genres", "belongs_to_collection",
    "original_language", "budget_musd", "revenue_musd", "production_companies",
    "production_countries", "vote_count", "vote_average", "popularity", "runtime",
    "overview", "spoken_languages", "poster_path", "cast", "cast_size", "director",
    "crew_size",
)

#: Columns of the clean movie table, in order.
CLEAN_COLUMNS = CLEAN_ORDER + ("backdrop_path", "origin_country", "fetched_at")

#: Columns of a flattened record, in order.
FLAT_COLUMNS = (
    "id", "title", "tagline", "release_date", "genres", "belongs_to_collection",
    "original_language", "production_companies", "production_countries", "vote_count",
    "vote_average", "popularity", "runtime", "overview", "spoken_languages", "poster_path",
    "cast", "cast_size", "director", "crew_size", "backdrop_path", "origin_country",
    "fetched_at", "budget", "revenue", "status",
)

#: Columns of a repaired row, in order (the clean columns plus status).
REPAIRED_COLUMNS = CLEAN_COLUMNS + ("status",)

#: The 25 columns whose filled values the completeness rule counts.
COMPLETENESS_COLUMNS = CLEAN_ORDER + ("backdrop_path", "origin_country", "status")

#: Numeric record fields the analysis reads as doubles.
NUMERIC_FIELDS = ("id", "budget", "popularity", "revenue", "runtime", "vote_average", "vote_count")

#: The separator of joined multi-valued attributes.
SEP = "|"
