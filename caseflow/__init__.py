"""caseflow: Spark jobs for service requests that are opened, categorised and closed.

The package loads paged JSON records into a star schema (four name dimensions and
one fact table keyed by request), keeps it current in batch or with Structured
Streaming, and reports workload, closure rates, resolution times and demand over
time as lazy DataFrames.

Subpackages:

* ``functions``  column expressions: key casts, date parsing, coordinates, rounding
* ``sources``    table readers, JSON page decoding, the paged HTTP data source
* ``operators``  load steps: arrivals, page refusal, dimensions, upsert, checks
* ``plans``      reports and whole jobs built from the operators
* ``streaming``  micro-batch page loading and incrementally maintained counts
"""

__version__ = "0.1.0"
