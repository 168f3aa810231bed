"""Pipelines for small labelled images: datasets, classifiers and generative models."""
