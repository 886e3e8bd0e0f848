"""creatorlake: a Spark-native warehouse for channel and video performance data.

Raw API responses are kept as permanent history, staged into typed observations,
turned into daily deltas of cumulative counters, versioned as type 2 history and
published as a star schema with roll-ups through an organization > studio >
channel hierarchy. Every job is a DataFrame transformation; writes are confined
to the warehouse helpers, the ledgers, the migrations and the stream runners.
"""

__version__ = "0.1.0"
