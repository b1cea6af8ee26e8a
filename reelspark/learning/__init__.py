"""Models trained on warehouse data and its manually curated labels."""
