"""DataFrame operators: length profiles, sentiment, features, clustering and cluster reports."""
