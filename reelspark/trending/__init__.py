"""Detection of trending people in posts, and the feeds built from their movies."""
