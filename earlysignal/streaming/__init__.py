"""Incremental maintenance of the window click features: batch upserts and Structured Streaming."""
