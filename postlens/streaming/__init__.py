"""Structured Streaming jobs over the post feed: cleaned upserts, daily sentiment, cluster assignment."""
