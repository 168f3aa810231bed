"""Bank account pipelines: predict customer value from a wide, sparse table of amounts."""
