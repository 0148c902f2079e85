"""End-to-end pipelines that combine sources, operators and models for data preparation, training and prediction."""
