"""Loan delinquency: lifetime summaries, look-ahead labels and the training table."""
