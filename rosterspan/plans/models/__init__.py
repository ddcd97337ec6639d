"""Prediction and segmentation models for planners. Each predictive model is trained on data before a cutoff."""
