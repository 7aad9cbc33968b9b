"""Election setup: ingestion and validation of registers, the person feed and nominations."""
