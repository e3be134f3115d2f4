"""Event-log analytics for an online shop, expressed as Spark DataFrame jobs.

The library reads the shop's raw logs (behaviour, web access, ad clicks, app
marketing events, logins, orders and payment receipts), types them, and
computes traffic metrics, rankings, fraud filters, login alerts and payment
checks on event time, for batch tables and Structured Streaming alike.

Subpackages:

- ``sources``: readers for the raw and typed logs, line ingestion, quarantine
  and the sinks results are written to.
- ``functions``: column expressions shared by the operators.
- ``operators``: DataFrame-to-DataFrame operators (windowed counts, rankings,
  ordered per-key scans, pattern matches, joins).
- ``plans``: the jobs, each reading a folder of tables and returning a result.
- ``streaming``: the same jobs on streams, with checkpoints and state.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
