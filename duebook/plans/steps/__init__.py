"""The individual transformation steps of the jobs, each exposed as a standalone query over full tables.

Use them to trace how a value was derived, or as usage examples for the operators and column functions.
The constant after each function holds the equivalent SQL query.
"""
