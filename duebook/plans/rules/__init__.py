"""Table-driven business rule evaluation."""
