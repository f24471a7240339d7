"""telemetra: sensor-telemetry analytics on Spark.

Decode device messages, group frames into sessions and windows, score health
sessions, and maintain and search the stored tables, with the same DataFrame
operators in batch jobs and Structured Streaming jobs.
"""
