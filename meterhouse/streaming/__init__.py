"""Structured Streaming jobs that update persisted tables as files arrive.

The jobs use no watermarks, because corrections can arrive arbitrarily late and must still be
applied. Results are independent of file arrival order, micro-batch boundaries and restarts.
"""
