"""Reading staged extracts and feeds; writing tables."""
