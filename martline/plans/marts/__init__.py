"""Load, audit and export jobs for the orders, customers and order items marts."""
