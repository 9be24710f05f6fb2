"""Sales and catalog reports as DataFrame transformations. ``queries`` runs them against a data directory."""
