"""cohortflow: mobile-game marketing and monetisation analytics on Spark.

The package is a set of DataFrame-to-DataFrame functions with input and
output at the edges:

* ``sources``   readers for landed tables, files and nested vendor payloads
* ``sinks``     writers for targets, archives and partitioned shard tables
* ``functions`` column expressions shared by the reports (device identity,
                counted purchases, date parsing, name cleaning)
* ``operators`` relational building blocks: latest-row reduction, upserts,
                date and key replacement, cursor increments, comparisons
* ``plans``     the reports: cohort economics, retention, campaign blends,
                mediation metrics and the data-quality profiles
* ``loads``     replication and restatement jobs that write targets
* ``streaming`` Structured Streaming forms of the replication jobs
"""

__version__ = "0.1.0"
