"""Customer, city and payment reports for the sales dashboard."""
