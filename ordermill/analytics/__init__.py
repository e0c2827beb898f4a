"""Dashboard cards and reports on sales, delivery, customers, sellers and order status."""
