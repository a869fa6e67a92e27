"""Warehouse reports for event organisers. Means exclude zeros, which mark unasked questions.

Reports that take ``facts`` and ``events`` match the reporting view's join cardinality: each fact
counts once per matching row in the event dimension. They do so by aggregating before the join.
"""
