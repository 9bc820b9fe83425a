"""Classifiers on the eight encoded effects and their confusion metrics."""
