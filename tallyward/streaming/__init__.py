"""Tables maintained incrementally with Structured Streaming.

Late rows are never dropped, so no watermarks are used. Results are independent of arrival order,
micro-batch boundaries and restarts.
"""
