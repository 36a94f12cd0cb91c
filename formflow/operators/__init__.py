"""Reusable DataFrame transformations: layouts, form extraction, current figures, ordering."""
