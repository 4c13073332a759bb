"""End-to-end jobs: model build, data tests and the ingest loads."""
