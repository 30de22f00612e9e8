"""General-purpose DataFrame operators that handle key skew and scale to any number of rows."""
