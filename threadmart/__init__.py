"""A layered Spark warehouse that transforms raw forum post listings into a validated star schema."""

__version__ = "0.2.0"
