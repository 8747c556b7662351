"""Analyses, reconciliation checks, report sections and the standard jobs."""
