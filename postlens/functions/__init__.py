"""Column expressions used by the jobs: text cleaning, dates and tokens."""
