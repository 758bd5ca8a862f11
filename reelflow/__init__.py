"""reelflow: Spark-native analytics for catalogues of nested movie records.

The package turns landed catalogue records (nested JSON rows with structs and
arrays of structs) into a flat, deduplicated movie table and derives rankings,
searches, grouped reports, chart datasets, data-quality reports, graph
measures and streaming monitors from it.  Every operator is a lazy
``DataFrame -> DataFrame`` transformation built from Spark's own expressions,
so Catalyst prunes nested columns, pushes filters into the scan and combines
aggregates before each shuffle.

Layout:

* ``functions``  column-expression builders (nested fields, value repair, text)
* ``operators``  generic DataFrame operators (cleaning, ranking, aggregation,
  sampling, graph algorithms, models)
* ``sources``    table readers, the retrying record fetch, JSON Lines landing
* ``plans``      the movie pipeline and every named job over the movie tables
* ``streaming``  Structured Streaming jobs that keep tables and monitors current
"""

__all__ = ["schema"]
