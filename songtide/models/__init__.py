"""Audio feature, post score, title and recommendation models, evaluated on held-out data."""
