"""Incremental ingestion and stored tables kept current as files arrive."""
