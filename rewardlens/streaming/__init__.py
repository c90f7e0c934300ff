"""Structured Streaming versions of the incremental jobs.

Every job reads an export folder as a file stream, processes it in
micro-batches and keeps its results in tables that survive a restart:

* the stream's checkpoint (offsets, and operator state where a job keeps
  state) lives under ``<out>/_streams/<job>``;
* per-batch output goes to ``<table>/batch=<id>`` and is overwritten whole
  when a batch is re-run after a failure, so a batch is never applied twice;
* the current view of a table is computed from its batches with a
  combinable aggregate (latest version per key, or a sum of counts).

``run_stream`` starts a query with ``availableNow`` by default: it
processes everything that has landed and stops, which is how a scheduled
incremental load runs; pass another trigger to keep it running.
"""
