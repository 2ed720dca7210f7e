"""Multi-step batch jobs that load, maintain, validate and publish a store's data."""
