"""Shared plan fragments: the report filter, order scope and gap-filled series."""
