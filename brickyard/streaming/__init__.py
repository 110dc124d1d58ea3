"""Structured Streaming jobs: file-feed ingestion, de-duplication, reports and vault loads."""
