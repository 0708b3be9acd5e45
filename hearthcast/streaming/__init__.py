"""Structured Streaming jobs that incrementally update tables as files arrive.

Data can arrive arbitrarily late, so a state store could never evict its state. The jobs persist
state in Parquet tables instead, and access only the years present in each batch.
"""
