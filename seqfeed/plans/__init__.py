"""End-to-end jobs for corpus preparation, training data feeds, training, scoring and run history."""
