"""Structured Streaming: record sources, the per-micro-batch job engine, row handlers and stateful reports."""
