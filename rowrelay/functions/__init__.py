"""Column expressions for update masks, wire encoding, envelopes, comparisons and timestamps.

Most helpers take and return Spark SQL strings. Expressions are generated once per table column,
and a string reaches the JVM in one call, whereas a ``Column`` tree needs several calls per node.
"""
