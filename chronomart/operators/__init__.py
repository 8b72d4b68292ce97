"""Reusable DataFrame operators: keys, temporal collapse and joins, snapshots, profiling.

Operators take column names and know nothing about customers or domains; the models in
``chronomart.plans`` bind them to the business rules.
"""
