"""Loan deferrals, which append instalments with interest to the end of a loan's schedule."""
