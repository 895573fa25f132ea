"""The marketplace warehouse: orders, payments, reviews, products, sellers and customers."""
