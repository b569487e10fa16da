"""DataFrame utilities that preserve parallelism when keys are skewed.

These utilities are independent of the aircraft and event domains. Each returns the same result as the
standard join, window or aggregation that it replaces.
"""
