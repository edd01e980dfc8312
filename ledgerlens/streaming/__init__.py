"""Structured Streaming jobs that keep ledger tables current as rows arrive.

Each job takes a streaming DataFrame read from a landing folder and output
locations, and returns the started ``StreamingQuery``; a ``read_*`` function
gives the job's table as a batch DataFrame. Progress and state live in the
checkpoint folder, so a stopped job restarts where it left off.
"""
