"""The gold layer: player metrics, champion pools and reports built from silver games."""
