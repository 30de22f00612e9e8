"""Clean raw sources into typed tables with a consistent schema across years."""
