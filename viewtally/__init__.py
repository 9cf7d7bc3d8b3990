"""viewtally: page-view analytics on Spark.

Counts views and collects distinct users per platform and time window with
salted two-stage aggregation, so that one hot platform never lands on a single
task, and removes repeated views either exactly or with fixed-memory Bloom
filters.  Everything is expressed as DataFrame and Structured Streaming
operations; Python only builds plans, except for the small group-state
functions of the streaming Bloom filter.
"""

__version__ = "0.1.0"
