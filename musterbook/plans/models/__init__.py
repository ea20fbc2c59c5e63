"""Prediction, segmentation and recommendation jobs."""
