"""Readers for the billing tables and the two forms of the tenant registry."""
