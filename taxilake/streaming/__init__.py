"""Structured Streaming jobs: file-stream ingestion to bronze, continuous conformance,
deduplication, hourly windows, daily upserts and a late-trip audit (see ``trips``)."""
