"""The analyses, one module per domain."""
