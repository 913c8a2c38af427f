"""reelhouse: a Spark-native media catalog.

Captured responses of a movie feed ("now playing" pages) and a TV schedule feed are
validated, stored as dated raw snapshots, standardized into one ten-field record,
kept as dated Parquet zones, stacked into a thirteen-column catalog and published
as search documents, in batch or incrementally with Structured Streaming.

Every step is a DataFrame transformation; reads and writes sit at the edges and
take their paths as arguments.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
