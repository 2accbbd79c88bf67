"""flightdeck: flight-tracking analytics on Spark.

The package turns periodic snapshots of a live flight feed, landed detail documents and three
reference directories (airports, airlines, country to continent) into indicators and history
reports. Every job is a composition of DataFrame operations that Catalyst plans; the caller owns
the SparkSession, and nothing runs at import time.

Layout:
    schemas      declared StructTypes of every input and landed file
    functions/   Column -> Column expressions (distance, durations, manufacturers, Paris time)
    sources/     table readers, the raw zone, detail parsing, directories and sinks
    operators/   reusable DataFrame -> DataFrame steps (joins, newest poll, top-k, graphs)
    plans/       the queries: indicators, history, quality, network and model jobs
    streaming/   Structured Streaming jobs that keep results current as polls land
"""

__all__ = ["schemas"]
