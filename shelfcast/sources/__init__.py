"""Data sources and storage: tables, landing zones, file formats and the catalog service."""
