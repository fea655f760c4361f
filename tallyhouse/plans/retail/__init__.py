"""Store chain pipelines: table generation at any scale, sales settlement and inventory tracking.

The generated data depends on the random draws' salts, ranges and lists, including their order. Changing any alters the rows.
"""
