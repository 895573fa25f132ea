"""Hand-sign image classification: preprocessing, training, scoring and evaluation."""
