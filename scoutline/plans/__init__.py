"""Multi-step pipelines for collection, training, serving and registration."""
