"""Listing analytics on Spark.

Landed search-result pages of a property-listing crawl are decoded, validated,
scored and published as keyed snapshots that a search front end queries.  The
package is organised by role:

* ``sources``   – readers with explicit schemas and the snapshot store (sinks).
* ``functions`` – column-expression builders (text, JSON values, geometry).
* ``operators`` – general DataFrame operators (relative scores, nearest point,
                  keyed upserts, size-checked broadcast).
* ``plans``     – the jobs: extraction, scoring, refresh, search, reports.
* ``streaming`` – incremental ingest of landed pages with Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
