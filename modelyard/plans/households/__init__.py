"""Household survey pipelines: data cleaning, ratio features, household aggregates and poverty level prediction."""
