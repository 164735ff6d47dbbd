"""Exact reports built on search touches and attributed purchases.

Each operator takes raw hits, plus rules where needed, and returns monetary values as decimals.
"""
