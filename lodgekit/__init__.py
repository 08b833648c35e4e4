"""lodgekit: Spark jobs that turn a co-living operator's warehouse tables into reports.

The package is organised by role:

* ``sources``   read the rule log and the residence masters with declared types,
                and copy the rule table into a partitioned lake table.
* ``functions`` column expressions: label extraction from irregular JSON,
                location tokens, booking gates, title case.
* ``operators`` DataFrame -> DataFrame building blocks: newest-row-per-key
                deduplication, deny-list and pattern filters, hierarchy
                enrichment, fan-out, prefix maxima, connected components.
* ``sinks``     full-refresh snapshot publishing and delimited-text export.
* ``plans``     the reports and audits composed from the above; every job
                takes ``(spark, source_dir)`` and returns a DataFrame.
* ``streaming`` the same reports kept current over an append-only rule feed.
"""

__version__ = "0.1.0"
