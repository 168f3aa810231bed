"""Classified ad pipelines: category, price and text features, and deal probability prediction."""
