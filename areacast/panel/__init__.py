"""The panel dataset: one row per area and year, with all available features."""
