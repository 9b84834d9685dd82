"""DataFrame operators: marts, roll-ups, profiling, quality, trends, sketches and models.

Every operator takes DataFrames and returns a lazy DataFrame; nothing is
collected. ``joins`` and ``positions`` hold the skew-aware join and the exact
global numbering the others build on; ``sql`` holds a plain-SQL statement of
each relational query, used to check the operators.
"""
