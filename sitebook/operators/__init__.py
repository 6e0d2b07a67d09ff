"""Generic DataFrame operators that are independent of the register schema.

All of them tolerate key skew: a single key may account for a large share of the rows.
"""
