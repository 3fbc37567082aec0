"""Graph analytics jobs for linked orders and product-seller relationships."""
