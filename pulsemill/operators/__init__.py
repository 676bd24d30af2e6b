"""DataFrame-in, DataFrame-out analytics, independent of storage paths and the current time.

Column name arguments are interpolated into SQL expressions, so they must be plain identifiers.
Operators that reuse an intermediate result materialize it eagerly when called.
"""
