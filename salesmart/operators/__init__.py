"""Warehouse modelling steps, implemented as DataFrame transformations."""
