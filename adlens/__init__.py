"""adlens: Spark jobs for mobile-advertising logs.

The package turns raw delimited ad logs into a typed Parquet table, reports
funnel and spend measures by region, carrier, network, device, operating
system, app and channel, tags every event with weighted profile tags, sums
those tags per user, and merges users across device ids seen together with a
distributed connected-components job.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst prunes columns, pushes filters into the Parquet scan,
aggregates map-side and picks broadcast or shuffle joins from table sizes.

Layout:

* ``adlens.functions`` - ``Column`` builders (measures, labels, device ids,
  geohash, lenient number parsing, text formats).
* ``adlens.operators`` - table-level operators (KPI reports, lookups, tags,
  geographic enrichment, identity graph, profiles, approximate statistics).
* ``adlens.sources`` - readers and writers (raw log, dictionaries, sinks,
  versioned outputs).
* ``adlens.plans`` - the end-to-end jobs, each a function of
  ``(spark, data_dir)`` that reads the input tables and returns its result.
* ``adlens.streaming`` - Structured Streaming forms of the reports and
  profiles.
"""

__version__ = "0.1.0"
