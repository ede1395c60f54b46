"""Fitted models: team ratings, predictions, similarity and clusters."""
