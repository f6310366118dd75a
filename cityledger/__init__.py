"""cityledger: Spark-native analytics for city mobility, people and catalog data.

The library is a set of lazy ``DataFrame -> DataFrame`` functions grouped by
domain (taxi trips, bike rentals, census cohorts, salary histories, payroll,
film and car catalogs, keyed lists, document text), plus the file and JDBC
ingestion and the streaming job they rest on.  Everything is expressed with
Spark's built-in expressions so Catalyst can prune, push down and generate
code; no Python runs per row.
"""

__version__ = "0.1.0"
