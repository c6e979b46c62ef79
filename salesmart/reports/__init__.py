"""Reports on the modelled warehouse, built from typed sales lines, orders and master tables.

Where possible, lines are pre-aggregated by key before being joined to the master table. Joins then
process one row per key and period, regardless of skew in the sales data.
"""
