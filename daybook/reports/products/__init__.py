"""Reports on feature and product usage."""
