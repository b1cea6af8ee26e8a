"""Column expressions for titles, name lists, CSV lines, timestamps, numbers and HTML pages."""
