"""Text-corpus operators for training-data pipelines, each usable on its own."""
