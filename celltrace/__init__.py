"""celltrace: find which radio cells a subscriber used during each call, on Spark.

The package joins call records (``sip_invite``) with network events (``ebs``)
through the subscriber's bearer activations and deactivations, and carries
the table work around that detection: ingest, landing of CSV text, keyed
upserts, catalog registration, data-quality reports and analytics over the
detected cells.  Every job is a lazy DataFrame plan; the few iterative jobs
(graph algorithms, hour-by-hour backfill) drive Spark jobs from a loop whose
size is bounded by the number of iterations or hours, never by the data.
"""

__version__ = "0.1.0"
