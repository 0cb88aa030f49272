"""Text corpus preprocessing for language model training.

Operators are DataFrame transformations. ``queries`` applies each to the stored corpus tables.

Unless documented otherwise, each input row is one document: ids may be duplicated or null, null
text is treated as empty, empty input produces empty output, and extra columns never interfere
with an operator.
"""
