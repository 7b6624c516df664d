"""Whole jobs composed from the operators: the four load profiles, incremental
loads of the fact table and delivery-quality reports."""
