"""Generate online marketplace tables at any scale, reconcile orders and derive fulfilment data.

The generated data depends on the random salts, ranges and lists, including their order. Changing any changes the rows.
"""
