"""The movie cleaning pipeline: landed nested records to the clean movie table.

Stages, each a lazy projection or filter over the previous one:

1. ``flatten_records``  drops unused fields, turns structs and arrays into
   pipe-joined text, expands credits into cast, director and their sizes,
   types numbers as doubles and parses release dates;
2. ``repair_values``    zero amounts become unknown, amounts become millions,
   placeholder text and unrated averages become NULL;
3. ``filter_quality``   keeps each movie's latest fetch, then drops rows
   without id or title, rows with fewer than ten known values and movies not
   released;
4. ``finalize``         puts the columns into their published order.

The whole pipeline plans as one scan, one shuffle (on ``id``) and projections.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow import config
from reelflow.functions import nested, values
from reelflow.operators import cleaning
from reelflow.schema import (CLEAN_ORDER, COMPLETENESS_COLUMNS, FLAT_COLUMNS, NUMERIC_FIELDS,
                             REPAIRED_COLUMNS, SEP, UNUSED_FIELDS)
from reelflow.sources import tables, versions

log = logging.getLogger(__name__)

#: Minimum number of known values a clean row must hold.
MIN_FILLED = 10
#: The status a movie must have to be analysed.
RELEASED = "Released"


# --------------------------------------------------------------------------
# Flattening
# --------------------------------------------------------------------------

def _type(df: DataFrame, name: str) -> T.DataType | None:
    return df.schema[name].dataType if name in df.columns else None


def _as_text(df: DataFrame, name: str, key: str, skip_nulls: bool = False) -> Column:
    """Text form of a struct, array of structs, array of strings or string."""
    t = _type(df, name)
    c = F.col(name)
    if t is None:
        return F.lit(None).cast("string")
    if isinstance(t, T.StringType):
        return c
    if isinstance(t, T.StructType):
        return nested.struct_field(c, key) if key in t.fieldNames() else F.lit(None).cast("string")
    if isinstance(t, T.ArrayType):
        et = t.elementType
        if isinstance(et, T.StringType):
            return nested.join_strings(c, SEP)
        if isinstance(et, T.StructType) and key in et.fieldNames():
            return (nested.join_present_field(c, key, SEP) if skip_nulls
                    else nested.join_field(c, key, SEP))
    return F.lit(None).cast("string")


def _credit_columns(df: DataFrame) -> dict[str, Column]:
    t = _type(df, "credits")
    if not isinstance(t, T.StructType):
        # Already expanded (or never present): keep what is there.
        out = {}
        for name, default in (("cast", "string"), ("director", "string"),
                              ("cast_size", "int"), ("crew_size", "int")):
            out[name] = F.col(name) if name in df.columns else F.lit(None).cast(default)
        for name in ("cast_size", "crew_size"):
            out[name] = F.coalesce(out[name], F.lit(0))
        return out
    cast = F.col("credits.cast")
    crew = F.col("credits.crew")
    return {
        "cast": nested.join_field(cast, "name", SEP),
        "cast_size": nested.element_count(cast, "name"),
        "director": nested.names_with_job(crew, "Director", SEP),
        "crew_size": nested.element_count(crew, "name"),
    }


def _optional(df: DataFrame, name: str, kind: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(kind)


def flatten_records(records: DataFrame) -> DataFrame:
    """Flat rows from nested records, one per input row, columns in
    ``FLAT_COLUMNS`` order.

    Names are pipe-joined in array order; genre, company, language and cast
    names leave an empty slot for a NULL name, country names and codes skip
    NULLs.  Directors are crew whose job is exactly ``Director``.  Numbers
    become doubles, release dates are parsed strictly.  Text is not trimmed.
    """
    df = records.drop(*UNUSED_FIELDS)
    credits = _credit_columns(df)
    num = {f: (values.to_double(F.col(f)) if f in df.columns else F.lit(None).cast("double"))
           for f in NUMERIC_FIELDS}
    rd = _type(df, "release_date")
    release = (F.col("release_date") if isinstance(rd, T.DateType)
               else values.iso_date(F.col("release_date")) if rd is not None
               else F.lit(None).cast("date"))
    cols = {
        "id": num["id"],
        "title": _optional(df, "title", "string"),
        "tagline": _optional(df, "tagline", "string"),
        "release_date": release,
        "genres": _as_text(df, "genres", "name"),
        "belongs_to_collection": _as_text(df, "belongs_to_collection", "name"),
        "original_language": _optional(df, "original_language", "string"),
        "production_companies": _as_text(df, "production_companies", "name"),
        "production_countries": _as_text(df, "production_countries", "name", skip_nulls=True),
        "vote_count": num["vote_count"],
        "vote_average": num["vote_average"],
        "popularity": num["popularity"],
        "runtime": num["runtime"],
        "overview": _optional(df, "overview", "string"),
        "spoken_languages": _as_text(df, "spoken_languages", "english_name"),
        "poster_path": _optional(df, "poster_path", "string"),
        "cast": credits["cast"],
        "cast_size": credits["cast_size"].cast("int"),
        "director": credits["director"],
        "crew_size": credits["crew_size"].cast("int"),
        "backdrop_path": _optional(df, "backdrop_path", "string"),
        "origin_country": _as_text(df, "origin_country", "name", skip_nulls=True),
        "fetched_at": _optional(df, "fetched_at", "timestamp_ntz"),
        "budget": num["budget"],
        "revenue": num["revenue"],
        "status": _optional(df, "status", "string"),
    }
    return df.select(*[cols[c].alias(c) for c in FLAT_COLUMNS])


# --------------------------------------------------------------------------
# Value repair
# --------------------------------------------------------------------------

def zero_amounts_to_null(flat: DataFrame) -> DataFrame:
    """Zero budget, revenue and runtime become NULL."""
    return flat.withColumns({c: values.zero_to_null(c) for c in ("budget", "revenue", "runtime")})


def amounts_in_millions(flat: DataFrame) -> DataFrame:
    """Add ``budget_musd`` and ``revenue_musd`` (zero is unknown, then
    millions at four decimals) and drop the dollar columns."""
    return (flat.withColumns({
        "budget_musd": values.in_millions(values.zero_to_null("budget")),
        "revenue_musd": values.in_millions(values.zero_to_null("revenue")),
    }).drop("budget", "revenue"))


def null_text_placeholders(flat: DataFrame) -> DataFrame:
    """Placeholder taglines and overviews become NULL."""
    return flat.withColumns({c: values.placeholder_to_null(c) for c in ("tagline", "overview")})


def mask_unrated(flat: DataFrame) -> DataFrame:
    """A rating with no votes behind it becomes NULL."""
    return flat.withColumn("vote_average", values.null_unless_counted("vote_average", "vote_count"))


def repair_values(flat: DataFrame) -> DataFrame:
    """All value repairs in one projection, columns in ``REPAIRED_COLUMNS``
    order."""
    fixed = flat.withColumns({
        "budget_musd": values.in_millions(values.zero_to_null("budget")),
        "revenue_musd": values.in_millions(values.zero_to_null("revenue")),
        "runtime": values.zero_to_null("runtime"),
        "tagline": values.placeholder_to_null("tagline"),
        "overview": values.placeholder_to_null("overview"),
        "vote_average": values.null_unless_counted("vote_average", "vote_count"),
    })
    return fixed.select(*REPAIRED_COLUMNS)


# --------------------------------------------------------------------------
# Deduplication and quality rules
# --------------------------------------------------------------------------

def dedupe_latest(repaired: DataFrame) -> DataFrame:
    """One row per id (NULL ids form one group): the row fetched last."""
    return cleaning.latest_per_key(repaired, ["id"], "fetched_at")


def require_id_and_title(df: DataFrame) -> DataFrame:
    """Drop rows whose id is NULL or NaN or whose title is NULL."""
    return cleaning.require_present(df, ["id", "title"])


def min_filled_fields(df: DataFrame, minimum: int = MIN_FILLED) -> DataFrame:
    """Keep rows with at least ``minimum`` known values among the 25
    completeness columns."""
    return cleaning.min_filled(df, COMPLETENESS_COLUMNS, minimum)


def released_only(df: DataFrame) -> DataFrame:
    """Keep movies whose status is exactly ``Released``; drop the status."""
    return cleaning.keep_equal(df, "status", RELEASED, drop=True)


def passes_quality() -> Column:
    """The id/title, completeness and release rules as one predicate on a
    repaired row."""
    others = [c for c in COMPLETENESS_COLUMNS if c != "director"]
    # A record with a crew has a director text, so the text need not be built.
    has_director = (F.col("crew_size") > 0) | F.col("director").isNotNull()
    rule = (F.col("id").isNotNull() & ~F.isnan(F.col("id")) & F.col("title").isNotNull()
            & (values.filled_count(others) + has_director.cast("int") >= MIN_FILLED)
            & (F.col("status") == F.lit(RELEASED)))
    return F.coalesce(rule, F.lit(False))


def filter_quality(repaired: DataFrame) -> DataFrame:
    """Latest fetch per id, then the id/title, completeness and release rules:
    a movie whose latest copy fails is dropped even when an older copy would
    pass.

    Each row's verdict is computed before the deduplication (a row carries
    its own verdict, so the result is the same), which lets the shuffle
    carry one flag instead of every column the rules look at: columns a
    query does not use, such as long overviews, are pruned before the
    shuffle.  Rows without an id never survive, so they are dropped before
    it too.
    """
    flagged = (repaired.filter(F.col("id").isNotNull() & ~F.isnan(F.col("id")))
                       .withColumn("__keep", passes_quality()))
    latest = dedupe_latest(flagged)
    return latest.filter(F.col("__keep")).drop("__keep", "status")


def finalize(df: DataFrame) -> DataFrame:
    """Published column order: the listed columns that ``df`` has come first,
    the others follow in their earlier order."""
    return cleaning.columns_first(df, CLEAN_ORDER)


def clean(records: DataFrame) -> DataFrame:
    """The clean movie table from landed records, as one lazy plan."""
    return finalize(filter_quality(repair_values(flatten_records(records))))


def write_clean_table(clean_df: DataFrame, path: str) -> dict[str, int]:
    """Write the clean table as Parquet into the new folder ``path``.

    The row counts after filtering and after ordering are gathered by the
    write itself (an observation), not by extra passes over the data.
    """
    obs = Observation("clean_movies")
    observed = clean_df.observe(obs, F.count(F.lit(1)).alias("finalised"))
    observed.write.parquet(path)
    counts = obs.get
    # Ordering columns never changes the row count.
    report = {"cleaned": int(counts["finalised"]), "finalised": int(counts["finalised"])}
    log.info("clean movie table at %s: %s", path, report)
    return report


# --------------------------------------------------------------------------
# (spark, folder) entry points
# --------------------------------------------------------------------------

def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.movie_records(spark, folder)


def clean_movies_from(spark: SparkSession, folder: str) -> DataFrame:
    """The clean movie table of ``folder``'s records, as a lazy plan."""
    return clean(_records(spark, folder))


def store_clean_table(spark: SparkSession, clean_df: DataFrame, table: str) -> tuple[str, dict[str, int]]:
    """Store the clean table as a new version of ``table``; the new version
    replaces the previous one for every reader of ``read_clean_table``."""
    path = versions.new_version(spark, table)
    return path, write_clean_table(clean_df, path)


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest stored version of the clean table at ``table``."""
    latest = versions.latest_version(spark, table)
    if latest is None:
        raise FileNotFoundError(f"no stored clean table at {table}")
    return spark.read.parquet(latest)


def clean_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean movie table, store it as Parquet (a new version that
    replaces the previous one) and return the stored table."""
    table = config.table_location(spark, folder, "clean_movies")
    store_clean_table(spark, clean_movies_from(spark, folder), table)
    return read_clean_table(spark, table)


def order_clean_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return finalize(filter_quality(repair_values(flatten_records(_records(spark, folder)))))


def flatten_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_records(_records(spark, folder))


def _keyed(records: DataFrame, **cols: Column) -> DataFrame:
    return records.select("id", "fetched_at", *[c.alias(n) for n, c in cols.items()])


def collection_names_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return _keyed(r, belongs_to_collection=_as_text(r, "belongs_to_collection", "name"))


def join_struct_names_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return _keyed(r,
                  genres=_as_text(r, "genres", "name"),
                  production_companies=_as_text(r, "production_companies", "name"),
                  spoken_languages=_as_text(r, "spoken_languages", "english_name"))


def join_origin_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return _keyed(r, origin_country=_as_text(r, "origin_country", "name", skip_nulls=True))


def join_production_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return _keyed(r, production_countries=_as_text(r, "production_countries", "name", skip_nulls=True))


def cast_names_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return _keyed(r, cast=_credit_columns(r)["cast"])


def director_names_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return _keyed(r, director=_credit_columns(r)["director"])


def credit_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    c = _credit_columns(r)
    return _keyed(r, cast_size=c["cast_size"].cast("int"), crew_size=c["crew_size"].cast("int"))


def cast_numeric_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return _keyed(r, id_value=values.to_double("id"),
                  **{f: values.to_double(f) for f in NUMERIC_FIELDS if f != "id"}).select(
        "id", "fetched_at", "id_value", "budget", "revenue", "popularity", "runtime",
        "vote_average", "vote_count")


def parse_release_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return _keyed(r, release_date=values.iso_date("release_date"))


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_records(_records(spark, folder))


def zero_amounts_to_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return zero_amounts_to_null(_flat(spark, folder)).select("id", "fetched_at", "budget", "revenue", "runtime")


def amounts_in_millions_job(spark: SparkSession, folder: str) -> DataFrame:
    return amounts_in_millions(_flat(spark, folder)).select("id", "fetched_at", "budget_musd", "revenue_musd")


def null_text_placeholders_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_text_placeholders(_flat(spark, folder)).select("id", "fetched_at", "tagline", "overview")


def mask_unrated_votes_job(spark: SparkSession, folder: str) -> DataFrame:
    return mask_unrated(_flat(spark, folder)).select("id", "fetched_at", "vote_count", "vote_average")


def _repaired(spark: SparkSession, folder: str) -> DataFrame:
    return repair_values(_flat(spark, folder))


def repair_movie_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return _repaired(spark, folder)


def dedupe_movie_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_latest(_repaired(spark, folder))


def require_id_and_title_job(spark: SparkSession, folder: str) -> DataFrame:
    return require_id_and_title(_repaired(spark, folder))


def min_filled_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return min_filled_fields(_repaired(spark, folder))


def released_only_job(spark: SparkSession, folder: str) -> DataFrame:
    return released_only(_repaired(spark, folder))


def filter_movie_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_quality(_repaired(spark, folder))
