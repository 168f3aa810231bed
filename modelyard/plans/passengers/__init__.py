"""Passenger pipelines: title extraction, fare and family features, and survival prediction."""
