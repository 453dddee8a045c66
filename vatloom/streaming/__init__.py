"""Streaming tables that update incrementally as files arrive.

Postings can arrive months late and must still be included, so these streams do not use watermarks.
Results are independent of batch boundaries, arrival order and restarts.
"""
