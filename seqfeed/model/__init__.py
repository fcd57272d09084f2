"""The masked-token encoder that tasks run, its optimizer, and a counting baseline."""
