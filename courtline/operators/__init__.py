"""Relational operators over feed and feature tables."""
