"""Lazy DataFrame operators: features, profiling, labelling, encoding, training and scoring."""
