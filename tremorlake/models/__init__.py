"""Statistical models fitted to the catalog."""
