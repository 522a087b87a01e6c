"""CSV import and export: ingest deliveries, quarantine invalid records and export the star schema."""
