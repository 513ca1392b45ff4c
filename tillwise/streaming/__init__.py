"""Incremental table updates from daily loads and Structured Streaming.

Rows can arrive weeks late and must all be counted, so none may be dropped by a watermark. State that is bounded per
shop lives in Spark's state store. State that grows with the events lives in tables partitioned by week and sorted
by time. Each batch scans only the time ranges it touches and writes only the rows it changes.
"""
