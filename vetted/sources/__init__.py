"""Readers for declared external tables, seed files and relational databases."""
