"""Parse and validate order documents, and load them into the orders, customers and order items marts."""
