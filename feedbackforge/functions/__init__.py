"""Spark column expressions shared by the operators."""
