"""Tables maintained incrementally by Structured Streaming.

Comments can be fetched weeks after they were written, and late data must not be dropped, so there are
no watermarks. State that is no larger than the result is kept in Spark's state store. State that grows with
the input, such as previously seen ids, is kept in time-partitioned tables, and each micro-batch reads only the
partitions that its rows belong to.
"""
