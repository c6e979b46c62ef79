"""Coordinates and geometries for reseller locations, derived from a gazetteer and map tables."""
