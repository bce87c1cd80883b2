"""Product demand, seasonality and market basket analysis.

Every sale counts as a basket, including duplicates and refunds. Product names are matched exactly.
"""
