"""The silver layer: typed, deduplicated ranked games, loaded incrementally from bronze."""
