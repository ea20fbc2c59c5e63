"""Data quality audits of the export and the catalog that go beyond validation."""
