"""Doctor workloads and community service assignments."""
