"""Silver-layer analytics beyond the five gold reports: sales, sellers, customers, products, campaigns and delivery.

Where possible, items are pre-aggregated by id and day or month before joins and window functions. This limits skew,
since even a hot key has at most one row per period.
"""
