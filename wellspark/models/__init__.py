"""Curves and models fitted to the production history."""
