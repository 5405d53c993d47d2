"""Food delivery: users, orders, payments, dish prices and the visitor log."""
