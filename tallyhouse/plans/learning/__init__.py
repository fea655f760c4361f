"""Models that predict conversion, low-rating and return probabilities from the patterns seen in the reports."""
