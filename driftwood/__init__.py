"""driftwood: Spark-native ETL and reporting for a small data estate.

The library turns raw operational data (session documents, shop orders,
temperature logs, message topics, JSON and XML documents) into clean tables
and daily reporting marts. Every transformation is a DataFrame-to-DataFrame
function or a Column builder, so Catalyst plans, prunes and distributes the
work; jobs in :mod:`driftwood.jobs` wire sources, transformations and sinks
together for one run.

Packages:

* :mod:`driftwood.functions` - column expressions (text, time, numbers, arrays, JSON)
* :mod:`driftwood.sources` - readers for tables, files, topics and databases
* :mod:`driftwood.sinks` - writers: CSV objects, replaced and partitioned tables, topics
* :mod:`driftwood.operators` - deduplication, upsert, audits, quantiles, ranking
* :mod:`driftwood.plans` - the domain transformations (sessions, marts, orders, sensors, topics, documents)
* :mod:`driftwood.streaming` - Structured Streaming versions of the loads
* :mod:`driftwood.jobs` - runnable jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
