"""Bronze layer: turn user-entered handles and API responses into raw participant rows."""
