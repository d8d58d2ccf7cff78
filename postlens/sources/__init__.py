"""Reading the post tables, CSV export lines and word lists; storing and merging result tables."""
