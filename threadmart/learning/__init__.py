"""Models trained on the archive: forecasting, topic classification, score prediction, clustering, recommendations."""
