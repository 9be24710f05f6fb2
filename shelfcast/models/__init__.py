"""Estimators and models over a sales DataFrame. ``queries`` runs them against a data directory."""
