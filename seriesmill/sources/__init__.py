"""Data sources and storage: web sources, the landing zone, tables and the series store."""
