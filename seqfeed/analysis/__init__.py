"""Reports on corpora, batches, predictions and training runs."""
