"""Tiffin: a layered data warehouse for a food-delivery business, built with Spark."""
