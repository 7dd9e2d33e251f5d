"""Warehouse models for the staging, silver and gold layers, implemented as DataFrame transformations."""
