"""Declarative definitions of an application's record processing and failure handling."""
