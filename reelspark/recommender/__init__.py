"""The genre-based content model and the recommendations that are served from it."""
