"""stratus: Spark jobs for the operations data of a containerised web shop.

The package turns raw load balancer, application, network, audit, metric,
order-stream, catalog and cost records into curated tables and reports.
Everything is expressed with the DataFrame / SQL / Structured Streaming API so
that Catalyst plans it and the work scales out with the cluster.

Layout:
  sources/    declared schemas, table loading, file round trips, sinks
  functions/  column expressions (URL parts, addresses, JSON records, calendar)
  operators/  reusable relational operators (dedup, as-of/interval/range joins,
              skew-safe sessions and trailing windows, exact quantiles,
              sketches, graph algorithms, text similarity, nearest vectors)
  plans/      the reports and curation jobs, one function per job
  streaming/  Structured Streaming jobs with checkpoints and replay
"""

__version__ = "0.1.0"
