"""Reference SQL (DuckDB dialect) for the report jobs over clean movies.

Each constant states what the matching function in ``reports`` returns; the
clean table itself comes from ``movies_sql.CLEAN_MOVIES_SQL``.
"""

from reelflow.plans.movies_sql import with_clean, with_flat

_ROI = "CASE WHEN budget_musd >= 10 AND revenue_musd IS NOT NULL THEN revenue_musd / budget_musd END"


def _pieces(column: str, alias: str, keep: str) -> str:
    """Rows of ``keep`` columns and each trimmed, non-empty piece of ``column``."""
    return (f"(SELECT * FROM (SELECT {keep}, trim(unnest(string_split({column}, '|')), ' ') AS {alias} "
            f"FROM clean) WHERE {alias} <> '')")


def _top(order: str, extra: str = "", where: str = "") -> str:
    cols = "*" + (f", {extra}" if extra else "")
    w = f"WHERE {where}" if where else ""
    return with_clean(f"SELECT * FROM (SELECT {cols} FROM clean {w}) ORDER BY {order}, id LIMIT 10")


MOVIE_PROFIT_SQL = with_clean("SELECT id, revenue_musd - budget_musd AS profit FROM clean")
MOVIE_ROI_SQL = with_clean(f"SELECT id, {_ROI} AS roi FROM clean")
EXPLODE_GENRES_SQL = with_clean(f"SELECT id, genre FROM {_pieces('genres', 'genre', 'id')}")
EXPLODE_DIRECTORS_SQL = with_clean(f"SELECT id, director FROM {_pieces('director', 'director', 'id')}")

HIGHEST_REVENUE_SQL = _top("revenue_musd DESC NULLS LAST")
HIGHEST_BUDGET_SQL = _top("budget_musd DESC NULLS LAST")
HIGHEST_PROFIT_SQL = _top("profit DESC NULLS LAST", "revenue_musd - budget_musd AS profit")
LOWEST_PROFIT_SQL = _top("profit ASC NULLS FIRST", "revenue_musd - budget_musd AS profit")
HIGHEST_ROI_SQL = _top("roi DESC NULLS LAST", f"revenue_musd - budget_musd AS profit, {_ROI} AS roi",
                       "budget_musd >= 10")
LOWEST_ROI_SQL = _top("roi ASC NULLS FIRST", f"revenue_musd - budget_musd AS profit, {_ROI} AS roi",
                      "budget_musd >= 10")
MOST_VOTED_SQL = _top("vote_count DESC NULLS LAST")
HIGHEST_RATED_SQL = _top("vote_average DESC NULLS LAST", where="vote_count >= 10")
LOWEST_RATED_SQL = _top("vote_average ASC NULLS FIRST", where="vote_count >= 10")
MOST_POPULAR_SQL = _top("popularity DESC NULLS LAST")

_SCIFI_ACTION = ("(contains(genres, 'Science Fiction') OR contains(genres, 'Sci-Fi')) "
                 "AND contains(genres, 'Action') AND contains(lower(\"cast\"), 'sira tholvane')")
_ACTOR_DIRECTOR = "contains(lower(\"cast\"), 'sira tholvane') AND contains(lower(director), 'bardo kelmirra')"

SEARCH_SCIFI_ACTION_ACTOR_SQL = with_clean(
    f"SELECT * FROM clean WHERE {_SCIFI_ACTION} ORDER BY vote_average DESC NULLS LAST, id")
SEARCH_ACTOR_DIRECTOR_SQL = with_clean(
    f"SELECT * FROM clean WHERE {_ACTOR_DIRECTOR} ORDER BY vote_average DESC NULLS LAST, id")

FRANCHISE_VS_STANDALONE_SQL = with_clean(f"""
SELECT belongs_to_collection IS NOT NULL AS is_franchise,
       avg(revenue_musd) AS mean_revenue,
       quantile_disc({_ROI}, 0.5) AS median_roi,
       avg(budget_musd) AS mean_budget,
       avg(popularity) AS mean_popularity,
       avg(vote_average) AS mean_rating
FROM clean GROUP BY 1""")

FRANCHISE_SUCCESS_SQL = with_clean("""
SELECT belongs_to_collection, count(*) AS count_movies,
       sum(budget_musd) AS total_budget_musd, avg(budget_musd) AS mean_budget_musd,
       sum(revenue_musd) AS total_revenue_musd, avg(revenue_musd) AS mean_revenue_musd,
       avg(vote_average) AS mean_rating
FROM clean WHERE belongs_to_collection IS NOT NULL
GROUP BY 1 ORDER BY total_revenue_musd DESC NULLS LAST, belongs_to_collection""")

DIRECTOR_SUCCESS_SQL = with_clean(f"""
SELECT director, count(*) AS total_movies_directed, sum(revenue_musd) AS total_revenue_musd,
       avg(vote_average) AS mean_rating
FROM {_pieces('director', 'director', 'revenue_musd, vote_average')}
GROUP BY 1 ORDER BY total_revenue_musd DESC NULLS LAST, director LIMIT 10""")

ACTOR_SUCCESS_SQL = with_clean(f"""
SELECT actor, count(*) AS movies, sum(revenue_musd) AS total_revenue_musd,
       avg(vote_average) AS mean_rating
FROM {_pieces('"cast"', 'actor', 'revenue_musd, vote_average')}
GROUP BY 1 ORDER BY total_revenue_musd DESC NULLS LAST, actor LIMIT 10""")

GENRE_YEAR_SUMMARY_SQL = with_clean(f"""
SELECT CAST(year(release_date) AS INTEGER) AS release_year, genre, count(*) AS movies,
       sum(revenue_musd) AS total_revenue_musd, avg(vote_average) AS mean_rating
FROM {_pieces('genres', 'genre', 'release_date, revenue_musd, vote_average')}
GROUP BY 1, 2""")

COMPANY_SUCCESS_SQL = with_clean(f"""
SELECT company, count(*) AS movies, sum(budget_musd) AS total_budget_musd,
       sum(revenue_musd) AS total_revenue_musd, avg(roi) AS mean_roi
FROM (SELECT * FROM (SELECT budget_musd, revenue_musd, {_ROI} AS roi,
                            trim(unnest(string_split(production_companies, '|')), ' ') AS company
                     FROM clean) WHERE company <> '')
GROUP BY 1 ORDER BY total_revenue_musd DESC NULLS LAST, company""")

COUNTRY_SUCCESS_SQL = with_clean(f"""
SELECT country, count(*) AS movies, sum(revenue_musd) AS total_revenue_musd,
       avg(vote_average) AS mean_rating
FROM {_pieces('production_countries', 'country', 'revenue_musd, vote_average')}
GROUP BY 1""")

LANGUAGE_SUMMARY_SQL = with_clean("""
SELECT original_language, count(*) AS movies, avg(budget_musd) AS mean_budget_musd,
       avg(revenue_musd) AS mean_revenue_musd, avg(vote_average) AS mean_rating
FROM clean GROUP BY 1""")

ACTOR_DIRECTOR_PAIRS_SQL = with_clean("""
WITH a AS (SELECT DISTINCT id, trim(unnest(string_split("cast", '|')), ' ') AS actor FROM clean),
     d AS (SELECT DISTINCT id, trim(unnest(string_split(director, '|')), ' ') AS director FROM clean)
SELECT a.actor, d.director, count(*) AS movies, sum(c.revenue_musd) AS total_revenue_musd
FROM a JOIN d ON a.id = d.id JOIN clean c ON c.id = a.id
WHERE a.actor <> '' AND d.director <> ''
GROUP BY 1, 2 HAVING count(*) >= 2""")

BUDGET_QUANTILES_BY_GENRE_SQL = with_clean(f"""
WITH g AS (SELECT genre, budget_musd,
                  row_number() OVER (PARTITION BY genre ORDER BY budget_musd) AS r,
                  count(*) OVER (PARTITION BY genre) AS n
           FROM {_pieces('genres', 'genre', 'budget_musd')} WHERE budget_musd IS NOT NULL)
SELECT genre, any_value(n) AS n,
       max(CASE WHEN r = ceil(0.25 * n) THEN budget_musd END) AS q25,
       max(CASE WHEN r = ceil(0.5 * n) THEN budget_musd END) AS q50,
       max(CASE WHEN r = ceil(0.75 * n) THEN budget_musd END) AS q75
FROM g GROUP BY genre""")

RUNTIME_HISTOGRAM_SQL = with_clean("""
SELECT CAST(floor(runtime / 10) * 10 AS INTEGER) AS bucket_start, count(*) AS movies
FROM clean GROUP BY 1""")

REVENUE_BUDGET_REGRESSION_SQL = with_clean("""
SELECT count(*) AS n, regr_slope(revenue_musd, budget_musd) AS slope,
       regr_intercept(revenue_musd, budget_musd) AS intercept,
       regr_r2(revenue_musd, budget_musd) AS r2
FROM clean WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL""")

ROI_BY_GENRE_SQL = with_clean(f"""
SELECT genre, avg(roi) AS avg_roi
FROM (SELECT * FROM (SELECT {_ROI} AS roi, trim(unnest(string_split(genres, '|')), ' ') AS genre
                     FROM clean) WHERE genre <> '' AND roi IS NOT NULL)
GROUP BY 1 ORDER BY avg_roi, genre""")

YEARLY_BOX_OFFICE_SQL = with_clean("""
SELECT CAST(year(release_date) AS INTEGER) AS release_year, sum(revenue_musd) AS total_revenue_musd
FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST""")

FRANCHISE_REVENUE_CHART_SQL = with_clean("""
SELECT CASE WHEN belongs_to_collection IS NOT NULL THEN 'Franchise' ELSE 'Standalone' END AS is_franchise,
       avg(revenue_musd) AS avg_revenue
FROM clean GROUP BY 1""")

#: With at most 10,000 qualifying movies every pair is returned.
REVENUE_BUDGET_POINTS_SQL = with_clean("""
SELECT budget_musd, revenue_musd FROM clean
WHERE budget_musd IS NOT NULL AND NOT isnan(budget_musd)
  AND revenue_musd IS NOT NULL AND NOT isnan(revenue_musd)""")

POPULARITY_RATING_POINTS_SQL = with_clean("""
SELECT vote_average, popularity FROM clean
WHERE vote_average IS NOT NULL AND NOT isnan(vote_average)
  AND popularity IS NOT NULL AND NOT isnan(popularity)""")

STAGE_ROW_COUNTS_SQL = with_clean(f"""
SELECT 'cleaned' AS stage, count(*) AS "rows" FROM clean
UNION ALL SELECT 'finalised', count(*) FROM clean
UNION ALL SELECT 'scifi_action_hits', count(*) FROM clean WHERE {_SCIFI_ACTION}
UNION ALL SELECT 'actor_director_hits', count(*) FROM clean WHERE {_ACTOR_DIRECTOR}
UNION ALL SELECT 'franchises', count(DISTINCT belongs_to_collection) FROM clean""")

_PROFILED = ("belongs_to_collection", "genres", "production_countries", "production_companies",
             "spoken_languages", "origin_country", "cast", "cast_size", "director", "crew_size")

PROFILE_VALUE_COUNTS_SQL = with_flat(f"""
WITH pairs AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value FROM flat"
                                for c in _PROFILED)}),
counted AS (SELECT column_name, value, count(*) AS "rows" FROM pairs GROUP BY 1, 2)
SELECT column_name, value, "rows" FROM counted
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY "rows" DESC, value ASC NULLS FIRST) <= 20""")

COLLECTION_SEQUELS_SQL = with_clean("""
SELECT id, belongs_to_collection, release_date,
       CAST(row_number() OVER w AS INTEGER) AS sequence_no,
       CAST(date_diff('day', lag(release_date) OVER w, release_date) AS INTEGER) AS gap_days
FROM clean WHERE belongs_to_collection IS NOT NULL
WINDOW w AS (PARTITION BY belongs_to_collection ORDER BY release_date ASC NULLS LAST, id)""")
