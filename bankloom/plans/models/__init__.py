"""Scoring, classification and segmentation models trained on the typed tables with Spark ML."""
