"""Loyalty points awarded to the bank's customers for their previous year's borrowing."""
