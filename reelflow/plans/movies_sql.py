"""Reference SQL (DuckDB dialect) for the cleaning pipeline's jobs.

Each constant states, over the raw ``movie_records`` table, what the
matching Spark job returns; the tests run both and compare.  ``money``
rounding is written in integer arithmetic so both engines agree on ties.
"""

#: Flattened records (every raw row).
FLATTENED_RECORDS_SQL = r"""
SELECT
  CAST(id AS DOUBLE) AS id,
  title,
  tagline,
  CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(TRY_STRPTIME(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
  CASE WHEN len(genres) > 0
       THEN array_to_string(list_transform(genres, lambda x: coalesce(x.name, '')), '|') END AS genres,
  belongs_to_collection.name AS belongs_to_collection,
  original_language,
  CASE WHEN len(production_companies) > 0
       THEN array_to_string(list_transform(production_companies, lambda x: coalesce(x.name, '')), '|') END
       AS production_companies,
  CASE WHEN len(production_countries) > 0
       THEN coalesce(array_to_string(list_filter(list_transform(production_countries, lambda x: x.name),
                                                 lambda n: n IS NOT NULL), '|'), '') END AS production_countries,
  CAST(vote_count AS DOUBLE) AS vote_count,
  vote_average,
  popularity,
  CAST(runtime AS DOUBLE) AS runtime,
  overview,
  CASE WHEN len(spoken_languages) > 0
       THEN array_to_string(list_transform(spoken_languages, lambda x: coalesce(x.english_name, '')), '|') END
       AS spoken_languages,
  poster_path,
  CASE WHEN len(credits."cast") > 0
       THEN array_to_string(list_transform(credits."cast", lambda x: coalesce(x.name, '')), '|') END AS "cast",
  CAST(coalesce(len(credits."cast"), 0) AS INTEGER) AS cast_size,
  CASE WHEN len(credits.crew) > 0
       THEN coalesce(array_to_string(list_transform(list_filter(credits.crew, lambda x: x.job = 'Director'),
                                                    lambda x: coalesce(x.name, '')), '|'), '') END AS director,
  CAST(coalesce(len(credits.crew), 0) AS INTEGER) AS crew_size,
  backdrop_path,
  CASE WHEN len(origin_country) > 0
       THEN coalesce(array_to_string(list_filter(origin_country, lambda c: c IS NOT NULL), '|'), '') END
       AS origin_country,
  fetched_at,
  CAST(budget AS DOUBLE) AS budget,
  CAST(revenue AS DOUBLE) AS revenue,
  status
FROM movie_records
"""


def _millions(col: str) -> str:
    # Half away from zero on whole dollars, in integer arithmetic.
    return (f"CASE WHEN {col} = 0 THEN NULL ELSE "
            f"sign({col}) * ((abs(CAST({col} AS HUGEINT)) + 50) // 100) / 10000.0 END")


#: Repaired rows (every raw row), columns in the clean order plus status.
REPAIRED_RECORDS_SQL = f"""
WITH flat AS ({FLATTENED_RECORDS_SQL})
SELECT
  id, title,
  CASE WHEN lower(trim(tagline, ' ')) IN ('no tagline', 'no overview', 'no data', '') THEN NULL
       ELSE tagline END AS tagline,
  release_date, genres, belongs_to_collection, original_language,
  CAST({_millions('budget')} AS DOUBLE) AS budget_musd,
  CAST({_millions('revenue')} AS DOUBLE) AS revenue_musd,
  production_companies, production_countries, vote_count,
  CASE WHEN vote_count = 0 THEN NULL ELSE vote_average END AS vote_average,
  popularity,
  CASE WHEN runtime = 0 THEN NULL ELSE runtime END AS runtime,
  CASE WHEN lower(trim(overview, ' ')) IN ('no tagline', 'no overview', 'no data', '') THEN NULL
       ELSE overview END AS overview,
  spoken_languages, poster_path, "cast", cast_size, director, crew_size, backdrop_path,
  origin_country, fetched_at, status
FROM flat
"""

_FILLED = " + ".join(
    f"CAST({c} IS NOT NULL AS INTEGER)" for c in (
        "id", "title", "tagline", "release_date", "genres", "belongs_to_collection",
        "original_language", "budget_musd", "revenue_musd", "production_companies",
        "production_countries", "vote_count", "vote_average", "popularity", "runtime",
        "overview", "spoken_languages", "poster_path", '"cast"', "cast_size", "director",
        "crew_size", "backdrop_path", "origin_country", "status"))

_CLEAN_SELECT = """
  id, title, tagline, release_date, genres, belongs_to_collection, original_language,
  budget_musd, revenue_musd, production_companies, production_countries, vote_count,
  vote_average, popularity, runtime, overview, spoken_languages, poster_path, "cast",
  cast_size, director, crew_size, backdrop_path, origin_country, fetched_at
"""

#: Latest fetch per id (NULL ids one group).
LATEST_RECORDS_SQL = f"""
WITH repaired AS ({REPAIRED_RECORDS_SQL})
SELECT * FROM repaired
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""

#: The clean movie table.
CLEAN_MOVIES_SQL = f"""
WITH latest AS ({LATEST_RECORDS_SQL})
SELECT {_CLEAN_SELECT}
FROM latest
WHERE id IS NOT NULL AND NOT isnan(id) AND title IS NOT NULL
  AND ({_FILLED}) >= 10
  AND status = 'Released'
"""

#: Repaired rows that have an id and a title.
ID_AND_TITLE_SQL = f"""
WITH repaired AS ({REPAIRED_RECORDS_SQL})
SELECT * FROM repaired WHERE id IS NOT NULL AND NOT isnan(id) AND title IS NOT NULL
"""

#: Repaired rows with at least ten known values.
MIN_FILLED_SQL = f"""
WITH repaired AS ({REPAIRED_RECORDS_SQL})
SELECT * FROM repaired WHERE ({_FILLED}) >= 10
"""

#: Repaired rows of released movies, without the status.
RELEASED_ONLY_SQL = f"""
WITH repaired AS ({REPAIRED_RECORDS_SQL})
SELECT * EXCLUDE (status) FROM repaired WHERE status = 'Released'
"""


def _with(name: str, body: str, select: str) -> str:
    head = f"WITH {name} AS ({body})"
    rest = select.lstrip()
    if rest[:5].upper() == "WITH ":
        return f"{head},\n{rest[5:]}"
    return f"{head}\n{rest}"


def with_clean(select: str) -> str:
    """A query over the clean table, available as ``clean``."""
    return _with("clean", CLEAN_MOVIES_SQL, select)


def with_flat(select: str) -> str:
    """A query over the flattened records, available as ``flat``."""
    return _with("flat", FLATTENED_RECORDS_SQL, select)
