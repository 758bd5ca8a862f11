"""Reference SQL (DuckDB dialect) for the jobs on credits, medians and losses."""

from reelflow.plans.movies_sql import _FILLED, CLEAN_MOVIES_SQL, REPAIRED_RECORDS_SQL, with_clean
from reelflow.plans.reports_sql import _ROI
from reelflow.schema import CLEAN_COLUMNS


def _names(column: str) -> str:
    """Distinct names of every clean movie, as ``id, name``."""
    return (f"(SELECT DISTINCT * FROM (SELECT id, trim(unnest(string_split(\"{column}\", '|')), ' ') AS name FROM clean) "
            "WHERE name <> '')")


SIMILAR_MOVIES_SQL = with_clean(f"""
WITH names AS {_names('cast')}, sizes AS (SELECT id, count(*) AS n FROM names GROUP BY id),
pairs AS (SELECT a.id, b.id AS similar_id, count(*) AS shared
          FROM names a JOIN names b ON a.name = b.name AND a.id < b.id GROUP BY 1, 2)
SELECT p.id, similar_id, CAST(shared AS INTEGER) AS shared, shared / (a.n + b.n - shared) AS jaccard
FROM pairs p JOIN sizes a ON p.id = a.id JOIN sizes b ON similar_id = b.id""")

_CREDITS = """
raw AS (SELECT c.id, c.title, c.release_date, c.fetched_at, r.credits
        FROM clean c JOIN movie_records r ON r.id = c.id AND r.fetched_at = c.fetched_at),
credited AS (
  SELECT id, title, release_date, fetched_at, 'cast' AS role, p.id AS person_id, NULL AS job, p.name
  FROM (SELECT *, unnest(credits."cast") AS p FROM raw)
  UNION ALL
  SELECT id, title, release_date, fetched_at, 'crew', p.id, p.job, p.name FROM (SELECT *, unnest(credits.crew) AS p FROM raw))
"""

FILMOGRAPHY_SQL = with_clean(f"""
WITH {_CREDITS}
SELECT id, title, release_date, person_id, bool_or(role = 'cast') AS acted, bool_or(role = 'crew') AS directed
FROM credited WHERE lower(trim(name, ' ')) = 'sira tholvane' AND (role = 'cast' OR job = 'Director')
GROUP BY id, title, release_date, person_id""")

CATALOGUE_CREDITS_SQL = with_clean(f"""
WITH {_CREDITS},
people AS (SELECT person_id, name FROM credited WHERE name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY fetched_at DESC, name) = 1)
SELECT DISTINCT c.id, c.person_id, c.role, c.job, p.name
FROM credited c LEFT JOIN people p ON c.person_id = p.person_id WHERE c.person_id IS NOT NULL""")


def _past(column: str) -> str:
    return f"""(SELECT a.id, count(*) AS n, avg(m.revenue_musd) AS mean
FROM {_names(column)} a JOIN {_names(column)} b ON a.name = b.name
JOIN clean own ON own.id = a.id JOIN clean m ON m.id = b.id AND m.release_date < own.release_date GROUP BY a.id)"""


TRACK_RECORD_SQL = with_clean(f"""
SELECT c.id, c.release_date, coalesce(d.n, 0) AS director_movies, d.mean AS director_mean_revenue_musd,
       coalesce(a.n, 0) AS cast_movies, a.mean AS cast_mean_revenue_musd
FROM clean c LEFT JOIN {_past('director')} d ON d.id = c.id LEFT JOIN {_past('cast')} a ON a.id = c.id
WHERE c.release_date IS NOT NULL""")

ROI_MEDIANS_SQL = with_clean(f"""
WITH rated AS (SELECT *, {_ROI} AS roi FROM clean),
valued AS (
  SELECT 'collection' AS dimension, CASE WHEN belongs_to_collection IS NULL THEN 'Standalone' ELSE 'Franchise' END AS value, roi
  FROM rated
  UNION ALL SELECT 'language', original_language, roi FROM rated
  UNION ALL SELECT 'year', strftime(release_date, '%Y'), roi FROM rated
  UNION ALL SELECT * FROM (SELECT 'genre', trim(unnest(string_split(genres, '|')), ' ') AS genre, roi FROM rated) WHERE genre <> '')
SELECT dimension, value, count(*) AS movies, quantile_disc(roi, 0.5) AS median_roi
FROM valued WHERE roi IS NOT NULL GROUP BY 1, 2""")

CLEANING_LOSSES_SQL = f"""
WITH judged AS (
  SELECT CAST(id AS BIGINT) AS id, fetched_at,
         CASE WHEN title IS NULL THEN 'no_title' WHEN ({_FILLED}) < 10 THEN 'too_few_fields'
              WHEN status IS DISTINCT FROM 'Released' THEN 'not_released' END AS reason
  FROM ({REPAIRED_RECORDS_SQL}) WHERE id IS NOT NULL)
SELECT id, arg_max_null(reason, fetched_at) AS reason, max(fetched_at) AS last_fetched_at,
       max(fetched_at) FILTER (reason IS NULL) AS last_good_at
FROM judged GROUP BY id HAVING arg_max_null(reason, fetched_at) IS NOT NULL
"""

_COMPARED = [c for c in CLEAN_COLUMNS if c not in ("id", "fetched_at")]
_DIFFERING = ", ".join(f"""CASE WHEN o."{c}" IS DISTINCT FROM n."{c}" THEN '{c}' END""" for c in _COMPARED)
_EARLIER_RECORDS = "(SELECT * FROM movie_records WHERE fetched_at < TIMESTAMP '2026-05-01')"

CLEAN_TABLE_CHANGES_SQL = f"""
WITH old_table AS ({CLEAN_MOVIES_SQL.replace('FROM movie_records', f'FROM {_EARLIER_RECORDS}')}), new_table AS ({CLEAN_MOVIES_SQL}),
compared AS (SELECT coalesce(o.id, n.id) AS id, o.id IS NULL AS added, n.id IS NULL AS removed,
                    list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) AS columns
             FROM old_table o FULL JOIN new_table n ON o.id = n.id)
SELECT id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN NOT added AND NOT removed THEN array_to_string(columns, '|') END AS changed_columns
FROM compared WHERE added OR removed OR len(columns) > 0
"""
