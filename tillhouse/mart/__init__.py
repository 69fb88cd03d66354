"""Data mart layer: dimension tables and the sales and retention fact tables."""
