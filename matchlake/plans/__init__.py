"""Multi-step jobs that span layers: extraction, full refresh, migration and reports."""
