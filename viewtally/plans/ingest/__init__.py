"""Topic ingestion, event exports and audits of producer data."""
