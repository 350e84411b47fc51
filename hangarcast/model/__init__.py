"""Decision tree representation, training and persistence."""
