"""Campaign, customer and product catalogue reports for dashboards and planning."""
