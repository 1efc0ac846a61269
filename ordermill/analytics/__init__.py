"""Reports on revenue, customers, products and order histories."""
