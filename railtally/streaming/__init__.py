"""Streaming versions of the batch jobs that converge to the same tables.

Rows may arrive days late and a refetch may retract rows, so no watermark is safe and executor state would
grow without bound. These streams keep their state in date-partitioned tables instead. Event-level streams
write and shuffle only each micro-batch's data. Trip-level streams log each micro-batch's few candidate
endpoints and recompute the affected dates with the batch operators.
"""
