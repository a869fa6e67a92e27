"""Structured Streaming jobs that update tables incrementally as rows arrive.

Responses can arrive months late and none may be dropped, so a watermark could never evict state.
The jobs therefore do not use Spark's state store. The target table serves as the state, and each
micro-batch is either appended to it or merged into the few partitions that it affects.
"""
