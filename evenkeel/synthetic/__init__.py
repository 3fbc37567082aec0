"""Generate skewed sales data at any scale on the cluster, for testing joins and storage layouts."""
