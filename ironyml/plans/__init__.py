"""Recipes, tuning, training and scoring jobs built from the operators."""
