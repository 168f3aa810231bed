"""Property and sales pipelines: data profiling and the distribution of price estimation errors."""
