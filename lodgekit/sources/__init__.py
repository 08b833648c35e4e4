"""Readers for the rule log and the residence masters."""
