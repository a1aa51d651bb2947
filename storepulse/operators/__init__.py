"""Lazy DataFrame analyses over the retail tables."""
