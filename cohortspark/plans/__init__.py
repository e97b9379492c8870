"""Named jobs: each takes (spark, release folder) and returns a DataFrame."""
