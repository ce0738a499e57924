"""Structured Streaming jobs that incrementally update warehouse tables as source files arrive.

The jobs accept arbitrarily late data, so none sets a watermark. Unbounded state is stored on disk, either in the
warehouse or, for running averages, in the RocksDB state store. Final tables are independent of arrival
order, batch boundaries and restarts.
"""
