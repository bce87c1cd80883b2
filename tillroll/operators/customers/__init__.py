"""Customer behaviour. Customers are keyed by exact ``customer_name``, including the blank name.

The key can be heavily skewed: one name, such as the one for walk-in sales, may account for a large
share of all rows. No operator here shuffles all of a customer's sales into a single task.
"""
